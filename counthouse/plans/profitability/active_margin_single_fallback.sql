-- uses: asset_revenue
SELECT c_nuc, c_produto, count(*) FILTER (is_single) AS rows_single,
       ifnull(sum(vl_margem) FILTER (is_single), 0)::DECIMAL(28, 2) AS margin_single,
       ifnull(sum(vl_capital_afecto) FILTER (is_single), 0) AS cpa_single,
       count(*) AS rows_all, ifnull(sum(vl_margem), 0)::DECIMAL(28, 2) AS margin_all,
       ifnull(sum(vl_capital_afecto), 0) AS cpa_all
FROM asset_revenue
WHERE dt_referencia = DATE '2025-05-31'
GROUP BY ALL
