-- uses: profitability_backfill
WITH clients AS (
    SELECT nuc, sum(mrg_fin_act + mrg_fin_pass + mrg_comissao)::DECIMAL(28, 2) AS revenue, sum(cpa) AS cpa,
           count(DISTINCT cod_produto) AS product_count
    FROM profitability_backfill GROUP BY ALL
)
SELECT *, row_number() OVER w AS revenue_rank,
       (1 + 10 * (row_number() OVER w - 1) // count(*) OVER ())::INT AS decile,
       (sum(revenue) OVER w)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM clients
WINDOW w AS (ORDER BY revenue DESC, nuc)
