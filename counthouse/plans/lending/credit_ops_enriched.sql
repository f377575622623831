-- uses: enriched_loans
SELECT * FROM enriched_loans WHERE dt_processamento = DATE '2025-05-31'
