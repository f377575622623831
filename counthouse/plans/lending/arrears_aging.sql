-- uses: standing_loans
WITH aged AS (
    SELECT *, if(dt_ini_incump > DATE '1900-01-01', dt_processamento - dt_ini_incump, NULL) AS overdue
    FROM standing_loans
), buckets AS (
    SELECT dt_processamento, c_produto,
           CASE WHEN overdue > 180 THEN 'over_180' WHEN overdue > 90 THEN 'd91_180' WHEN overdue > 60 THEN 'd61_90'
                WHEN overdue > 30 THEN 'd31_60' WHEN overdue >= 0 THEN 'd0_30' ELSE 'none' END AS bucket,
           count(*) AS loans, sum(coalesce(vl_devedor, 0))::DECIMAL(28, 2) AS owed
    FROM aged GROUP BY ALL
)
SELECT *, owed::DOUBLE / nullif(sum(owed) OVER (PARTITION BY dt_processamento, c_produto), 0) AS owed_share
FROM buckets
