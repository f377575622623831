-- uses: weighted_assets
SELECT * FROM weighted_assets WHERE dt_referencia = DATE '2025-05-31'
