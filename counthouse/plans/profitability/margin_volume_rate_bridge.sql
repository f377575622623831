WITH operations AS (
    SELECT dt_referencia, c_produto, num_operacao,
           ifnull(sum(vl_margem), 0) AS m1, ifnull(sum(vl_saldo_medio), 0) AS b1
    FROM operacoes_margens_histo
    WHERE dt_referencia = last_day(dt_referencia) AND num_operacao IS NOT NULL AND c_produto IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, ifnull(m0::DOUBLE * (b1 - b0) / nullif(b0, 0), 0) AS volume
    FROM operations
    FULL JOIN (SELECT last_day(dt_referencia + 1) AS dt_referencia, c_produto, num_operacao, m1 AS m0, b1 AS b0
               FROM operations) USING (dt_referencia, c_produto, num_operacao)
)
SELECT dt_referencia, c_produto, ifnull(sum(m0), 0)::DECIMAL(28, 2) AS margin_before,
       sum(if(m0 IS NULL, m1, 0))::DECIMAL(28, 2) AS new_business,
       sum(if(m1 IS NULL, m0, 0))::DECIMAL(28, 2) AS lost_business,
       sum(volume) AS volume_effect, ifnull(sum(m1 - m0 - volume), 0) AS rate_effect,
       ifnull(sum(m1), 0)::DECIMAL(28, 2) AS margin_after
FROM pairs
WHERE dt_referencia IN (SELECT dt_referencia FROM operations)
  AND dt_referencia > (SELECT min(dt_referencia) FROM operations)
GROUP BY ALL
