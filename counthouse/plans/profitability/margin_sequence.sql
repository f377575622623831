-- uses: sequenced_margins
SELECT * FROM sequenced_margins WHERE dt_referencia = DATE '2025-05-31'
