-- uses: profitability_backfill
SELECT * FROM profitability_backfill WHERE dt_processamento IN (DATE '2025-04-30', DATE '2025-05-31')
