-- uses: loan_states
WITH positions AS (
    SELECT num_operacao, c_produto, dt_processamento, next_month_end, coalesce(vl_devedor, 0) AS owed FROM loan_states
), pairs AS (
    SELECT coalesce(b.dt_processamento, a.next_month_end) AS dt_processamento,
           coalesce(b.c_produto, a.c_produto) AS c_produto, a.owed AS was, b.owed AS is_now
    FROM positions a
    FULL JOIN positions b ON b.num_operacao = a.num_operacao AND b.dt_processamento = a.next_month_end
                         AND b.c_produto IS NOT DISTINCT FROM a.c_produto
)
SELECT dt_processamento, c_produto,
       coalesce(sum(was), 0)::DECIMAL(28, 2) AS opening,
       sum(if(was IS NULL, is_now, 0))::DECIMAL(28, 2) AS entered,
       sum(if(is_now > was, is_now - was, 0))::DECIMAL(28, 2) AS increased,
       sum(if(is_now < was, was - is_now, 0))::DECIMAL(28, 2) AS repaid,
       sum(if(is_now IS NULL, was, 0))::DECIMAL(28, 2) AS exited,
       coalesce(sum(is_now), 0)::DECIMAL(28, 2) AS closing
FROM pairs
WHERE dt_processamento IN (SELECT dt_processamento FROM positions)
  AND dt_processamento > (SELECT min(dt_processamento) FROM positions)
GROUP BY ALL
