-- uses: loan_moves
WITH RECURSIVE present AS (
    SELECT c_produto, loan_state, (count(*) FILTER (state = loan_state))::DOUBLE AS loans
    FROM (SELECT c_produto, state, unnest(['regular', 'delinquent', 'litigation', 'agreement', 'gone']) AS loan_state
          FROM loan_states WHERE dt_processamento = latest)
    GROUP BY ALL
), rates AS (
    SELECT a.c_produto, a.loan_state AS origin, b.loan_state AS target,
           if(count(m.to_state) = 0, (a.loan_state = b.loan_state)::INT,
              count(*) FILTER (m.to_state = b.loan_state) / count(*)) AS rate
    FROM present a
    JOIN present b ON b.c_produto IS NOT DISTINCT FROM a.c_produto
    LEFT JOIN loan_moves m ON m.c_produto IS NOT DISTINCT FROM a.c_produto AND m.from_state = a.loan_state
    GROUP BY a.c_produto, a.loan_state, b.loan_state
), projected(c_produto, months_ahead, loan_state, expected_loans) AS (
    SELECT c_produto, 0, loan_state, loans FROM present
    UNION ALL
    SELECT p.c_produto, months_ahead + 1, target, sum(expected_loans * rate)
    FROM projected p JOIN rates r ON r.c_produto IS NOT DISTINCT FROM p.c_produto AND origin = loan_state
    WHERE months_ahead < 12
    GROUP BY p.c_produto, months_ahead, target
)
SELECT * FROM projected WHERE months_ahead > 0
