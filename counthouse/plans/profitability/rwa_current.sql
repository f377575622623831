-- uses: sequenced_weights
SELECT * EXCLUDE (product_text) FROM sequenced_weights
WHERE dt_processamento <= DATE '2025-05-31'
QUALIFY dt_processamento = max(dt_processamento) OVER ()
