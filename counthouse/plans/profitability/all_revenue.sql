-- The three streams of every month-end in their common layout.
-- uses: asset_revenue
WITH pooled AS (
    SELECT 'asset' AS stream, * FROM asset_revenue
    UNION ALL BY NAME
    SELECT 'liability' AS stream, m.* EXCLUDE (vl_margem), vl_margem AS vl_margem_passiva
    FROM earning_margins m
    JOIN lookup_lists p ON p.list_name = 'l_produto' AND p.c_grande_rubrica_agr = 2 AND p.c_produto = m.c_produto
    UNION ALL BY NAME
    SELECT 'fee' AS stream, c_mes, c.dt_processamento AS dt_referencia, c_nuc, c.c_produto,
           vl_comissao AS vl_margem_comissoes
    FROM comissoes_consolidada_histo c
    JOIN lookup_lists i ON i.list_name = 'comissoes_l_itens' AND i.c_item = c.c_item
    JOIN a_resumo_nuc_fm ON nuc = c_nuc
)
SELECT stream, c_mes, dt_referencia, num_contribuinte, c_nic, c_nuc, c_produto, num_operacao, c_moeda,
       vl_saldo_medio, vl_margem, vl_margem_passiva, vl_margem_comissoes, vl_capital_afecto, c_mes_rw,
       vl_rw, vl_rw_rent, vl_rwa, vl_imparidade
FROM pooled
WHERE dt_referencia = last_day(dt_referencia)
