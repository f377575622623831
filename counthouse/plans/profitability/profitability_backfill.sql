-- uses: all_revenue
SELECT r.dt_referencia AS dt_processamento, c_mes AS cod_anomes, nuc, r.c_produto AS cod_produto,
       ifnull(sum(vl_margem), 0)::DECIMAL(28, 2) AS mrg_fin_act,
       ifnull(sum(vl_margem_passiva), 0)::DECIMAL(28, 2) AS mrg_fin_pass,
       ifnull(sum(vl_margem_comissoes), 0)::DECIMAL(28, 2) AS mrg_comissao,
       ifnull(sum(vl_capital_afecto), 0) AS cpa, NULL::VARCHAR AS origem_info
FROM all_revenue r
JOIN a_resumo_nuc_fm ON nuc = c_nuc
JOIN lookup_lists p ON p.list_name = 'l_produto' AND p.c_produto = r.c_produto
GROUP BY ALL
