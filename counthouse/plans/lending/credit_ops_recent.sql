-- uses: recent_loans
SELECT * FROM recent_loans WHERE dt_processamento = DATE '2025-05-31'
