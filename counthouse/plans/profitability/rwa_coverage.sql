-- uses: weighted_assets, prior_weights
WITH judged AS (
    SELECT *, CASE WHEN vl_rw_rent IS NOT NULL THEN 'current'
                   WHEN EXISTS (FROM prior_weights p
                                WHERE p.dt_referencia = a.dt_referencia AND p.c_produto = a.c_produto
                                  AND p.num_operacao = a.num_operacao AND p.vl_rw_rent IS NOT NULL) THEN 'prior'
                   ELSE 'default' END AS weight_source
    FROM weighted_assets a
    WHERE dt_referencia = last_day(dt_referencia)
)
SELECT dt_referencia, c_produto, weight_source, count(*) AS margin_rows,
       sum(coalesce(vl_saldo_medio, 0))::DECIMAL(28, 2) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY dt_referencia, c_produto) AS row_share
FROM judged
GROUP BY dt_referencia, c_produto, weight_source
