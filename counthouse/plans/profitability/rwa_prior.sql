-- uses: prior_weights
SELECT * EXCLUDE (dt_referencia) FROM prior_weights WHERE dt_referencia = DATE '2025-05-31'
