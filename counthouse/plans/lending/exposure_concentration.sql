-- uses: standing_loans
WITH exposures AS (
    SELECT dt_processamento, sum(vl_devedor) AS exposure FROM standing_loans WHERE c_nuc IS NOT NULL
    GROUP BY dt_processamento, c_nuc HAVING exposure > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt_processamento ORDER BY exposure) AS i,
           count(*) OVER (PARTITION BY dt_processamento) AS n,
           exposure::DOUBLE / sum(exposure) OVER (PARTITION BY dt_processamento) AS fraction
    FROM exposures
)
SELECT dt_processamento, count(*) AS unit_count, sum(exposure)::DECIMAL(28, 2) AS total_owed,
       max(fraction) AS largest_share, sum(fraction) FILTER (i > n - 20) AS top20_share,
       sum(fraction * fraction) AS hhi, sum((2 * i - n - 1) * fraction / n) AS gini
FROM ranked
GROUP BY ALL
