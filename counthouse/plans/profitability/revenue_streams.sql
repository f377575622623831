-- uses: all_revenue
SELECT * FROM all_revenue WHERE dt_referencia = DATE '2025-05-31'
