-- uses: all_revenue
SELECT * EXCLUDE (stream) FROM all_revenue WHERE stream = 'fee' AND dt_referencia = DATE '2025-05-31'
