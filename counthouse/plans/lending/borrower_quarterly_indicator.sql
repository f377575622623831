-- uses: borrower_monthly_indicator
SELECT * EXCLUDE (dt_processamento, numoper_total, numoper_irreg, vl_indicador),
       sum(numoper_total)::BIGINT AS numoper_total, sum(numoper_irreg)::BIGINT AS numoper_irreg,
       avg(vl_indicador) AS vl_indicador
FROM borrower_monthly_indicator
GROUP BY ALL
