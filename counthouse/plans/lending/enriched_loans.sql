-- Recent loans of every reporting date without restructurings, with their last installment.
-- uses: recent_loans, installment_ordinal
SELECT l.* REPLACE (coalesce(i.num_ult_prest, 0) AS num_ult_prest), NULL::DATE AS dt_pre_aprov_cred_imediato
FROM recent_loans l
JOIN lookup_lists p
  ON p.list_name = 'l_produto_histo' AND p.c_produto = l.c_produto AND p.dt_referencia = l.dt_processamento
LEFT JOIN installment_ordinal i ON i.num_operacao = l.num_operacao
WHERE l.c_produto NOT IN (1249, 1403, 1808, 1809, 1873, 1874) AND p.c_subfammis NOT IN (28, 40, 51, 52, 53)
