-- The fallback weights, with the month-end that they serve.
-- uses: sequenced_weights
SELECT DISTINCT last_day(dt_processamento + INTERVAL 2 MONTH) AS dt_referencia, c_mes, num_operacao, c_produto,
       c_mes AS c_mes_rw, vl_rw, vl_rw_rent, vl_rwa, vl_imparidade
FROM sequenced_weights
WHERE dt_processamento = last_day(dt_processamento) AND key_dgr NOT LIKE '%f'
  AND COLUMNS(['vl_rw', 'num_operacao', 'product_text']) IS NOT NULL
