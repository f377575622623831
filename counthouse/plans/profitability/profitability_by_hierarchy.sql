-- uses: profitability_backfill
WITH branches AS (
    SELECT nuc, min(cod_balcao_resp) AS c_orgao_resp FROM a_resumo_nuc_fm GROUP BY ALL
), paths AS (
    SELECT c_orgao_resp, c_rede, c_regiao, c_area FROM lookup_lists WHERE list_name = 'l_orgao'
    QUALIFY row_number() OVER (PARTITION BY c_orgao_resp ORDER BY c_rede, c_regiao, c_area) = 1
), placed AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS c_nivel
    FROM profitability_backfill LEFT JOIN branches USING (nuc) LEFT JOIN paths USING (c_orgao_resp)
), members AS (
    SELECT dt_processamento, c_nivel, if(c_nivel >= 1, c_rede, NULL) AS c_rede,
           if(c_nivel >= 2, c_regiao, NULL) AS c_regiao, if(c_nivel >= 3, c_area, NULL) AS c_area,
           if(c_nivel = 4, c_orgao_resp, NULL) AS c_orgao_resp, count(DISTINCT nuc) AS unit_count,
           sum(mrg_fin_act + mrg_fin_pass + mrg_comissao)::DECIMAL(28, 2) AS revenue, sum(cpa) AS cpa
    FROM placed GROUP BY ALL
)
SELECT *, if(cpa > 0, revenue / cpa, NULL) AS return_on_capital FROM members
