-- The asset margins of every date, with that date's own risk weights.
-- uses: earning_margins, sequenced_weights
WITH products AS (
    SELECT c_produto, CASE c_produto WHEN 500101 THEN 6867 WHEN 80001804 THEN 1804 ELSE c_produto END AS margin_code
    FROM lookup_lists WHERE list_name = 'l_produto' AND c_grande_rubrica_agr = 1
)
SELECT m.c_mes, m.dt_referencia, m.num_contribuinte, m.c_nic, m.c_nuc, p.c_produto, m.num_operacao, m.c_moeda,
       m.vl_saldo_medio, m.vl_margem, w.c_mes AS c_mes_rw, w.vl_rw, w.vl_rw_rent, w.vl_rwa, w.vl_imparidade
FROM earning_margins m
JOIN products p ON p.margin_code = m.c_produto
LEFT JOIN (FROM sequenced_weights WHERE key_dgr NOT LIKE '%f') w
       ON w.dt_processamento = m.dt_referencia AND w.num_operacao = m.num_operacao
      AND w.c_produto = p.c_produto AND w.c_nic = m.c_nic AND w.chave = m.chave
