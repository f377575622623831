-- uses: profitability_backfill
SELECT dt_processamento, nuc, cod_produto, count(*) AS row_count,
       min(cod_anomes) AS first_month, max(cod_anomes) AS last_month
FROM profitability_backfill
GROUP BY ALL
HAVING count(*) > 1
