-- uses: profitability_backfill
WITH sides(dt_processamento, nuc, margin_in, margin_out, fees_in, fees_out) AS (
    SELECT dt_referencia, c_nuc, ifnull(vl_margem, 0), 0, 0, 0 FROM operacoes_margens_histo
    UNION ALL SELECT dt_processamento, c_nuc, 0, 0, ifnull(vl_comissao, 0), 0 FROM comissoes_consolidada_histo
    UNION ALL SELECT dt_processamento, nuc, 0, mrg_fin_act + mrg_fin_pass, 0, mrg_comissao FROM profitability_backfill
)
SELECT dt_processamento, nuc,
       sum(margin_in)::DECIMAL(28, 2) AS source_margin, sum(margin_out)::DECIMAL(28, 2) AS fact_margin,
       sum(fees_in)::DECIMAL(28, 2) AS source_commission, sum(fees_out)::DECIMAL(28, 2) AS fact_commission,
       sum(margin_out + fees_out - margin_in - fees_in)::DECIMAL(28, 2) AS difference
FROM sides
WHERE dt_processamento = last_day(dt_processamento)
GROUP BY ALL
HAVING source_margin <> fact_margin OR source_commission <> fact_commission
