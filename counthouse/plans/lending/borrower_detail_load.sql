-- Rows without an operation delete nothing, so the date that is loaded twice has them twice.
-- uses: borrower_detail
SELECT * FROM borrower_detail WHERE dt_processamento IN (DATE '2025-04-30', DATE '2025-05-31')
UNION ALL
SELECT * FROM borrower_detail WHERE dt_processamento = DATE '2025-05-31' AND num_operacao IS NULL
