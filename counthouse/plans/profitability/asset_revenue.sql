-- The asset stream of every month-end. `is_single` marks the rows that a one-row fallback would leave.
-- uses: weighted_assets, prior_weights
WITH ranked_prior AS (
    SELECT *, row_number() OVER (PARTITION BY dt_referencia, c_produto, num_operacao
                                 ORDER BY vl_rw_rent DESC NULLS LAST) AS place
    FROM prior_weights
), filled AS (
    SELECT *, true AS is_single FROM weighted_assets WHERE vl_rw_rent IS NOT NULL
    UNION ALL
    SELECT a.* REPLACE (ifnull(a.c_mes_rw, p.c_mes_rw) AS c_mes_rw, ifnull(a.vl_rw, p.vl_rw) AS vl_rw,
                        ifnull(p.vl_rw_rent, 1)::DECIMAL(9, 4) AS vl_rw_rent, ifnull(a.vl_rwa, p.vl_rwa) AS vl_rwa,
                        ifnull(a.vl_imparidade, p.vl_imparidade) AS vl_imparidade),
           ifnull(place, 1) = 1
    FROM weighted_assets a LEFT JOIN ranked_prior p USING (dt_referencia, c_produto, num_operacao)
    WHERE a.vl_rw_rent IS NULL
)
SELECT f.* REPLACE (ifnull(c_mes_rw, 190001) AS c_mes_rw),
       if(f.c_produto = 1804, 0,
          vl_saldo_medio::DOUBLE * taxa_nvl_cap_proprio * vl_rw_rent / 360 * day(f.dt_referencia)) AS vl_capital_afecto
FROM filled f JOIN lookup_lists r ON r.list_name = 'rentabilidade_be_param' AND r.dt_processamento = f.dt_referencia
