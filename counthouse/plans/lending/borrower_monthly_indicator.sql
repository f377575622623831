-- uses: borrower_detail
WITH branches AS (
    SELECT c_periodo, dt_processamento, COLUMNS('^[cd]_(rede|regiao|area|orgao_resp)$'),
           count(DISTINCT num_operacao) AS operations,
           count(DISTINCT num_operacao) FILTER (c_situacao IN (11, 16)) AS bad
    FROM borrower_detail
    WHERE dt_processamento = last_day(dt_processamento)
    GROUP BY ALL
)
SELECT c_periodo, dt_processamento, c_nivel, c_rede, d_rede,
       if(c_nivel >= 2, c_regiao, NULL) AS c_regiao, if(c_nivel >= 2, d_regiao, NULL) AS d_regiao,
       if(c_nivel >= 3, c_area, NULL) AS c_area, if(c_nivel >= 3, d_area, NULL) AS d_area,
       if(c_nivel = 4, c_orgao_resp, NULL) AS c_orgao_resp, if(c_nivel = 4, d_orgao_resp, NULL) AS d_orgao_resp,
       2 AS c_indicador, sum(operations)::BIGINT AS numoper_total, sum(bad)::BIGINT AS numoper_irreg,
       100 * sum(bad) / nullif(sum(operations), 0) AS vl_indicador
FROM (SELECT *, unnest([1, 2, 3, 4]) AS c_nivel FROM branches)
GROUP BY ALL
