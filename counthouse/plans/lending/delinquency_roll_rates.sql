-- uses: loan_moves
SELECT dt_processamento, from_state, to_state, count(*) AS loans,
       sum(coalesce(vl_devedor, 0))::DECIMAL(28, 2) AS owed,
       count(*) / sum(count(*)) OVER (PARTITION BY dt_processamento, from_state) AS roll_rate
FROM loan_moves
GROUP BY dt_processamento, from_state, to_state
