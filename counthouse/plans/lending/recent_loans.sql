-- The recently opened loans of every reporting date. Rows of one operation take their ids in any order.
SELECT p.d_produto, l.c_produto, s.d_situacao, l.c_situacao, l.dt_processamento, l.c_nuc, l.c_nic,
       l.num_operacao, l.num_operacao_ant, u.c_orgao_resp, l.vl_emprestimo, l.vl_devedor, l.dt_ini_incump,
       l.vl_total_util, l.num_total_prest, 0 AS num_ult_prest, l.dt_ult_prest, l.prazo_carencia,
       l.prazo_amortiz, l.dt_abertura, l.dt_vencimento, l.c_period_cobr_utiliz, l.dt_carregamento,
       l.dt_prim_utilizacao, l.dt_prox_prest, 0::SMALLINT AS fl_pre_aprov_cred_imediato,
       NULL::DECIMAL(13, 2) AS vl_pre_aprov_cred_imediato,
       row_number() OVER (PARTITION BY l.dt_processamento ORDER BY l.num_operacao NULLS LAST) AS id
FROM operacoes_credito_cp_histo l
JOIN nuc_histo u USING (c_nuc, dt_processamento)
JOIN lookup_lists p
  ON p.list_name = 'l_produto_histo' AND p.c_produto = l.c_produto AND p.dt_referencia = l.dt_processamento
JOIN lookup_lists s ON s.list_name = 'l_situacao' AND s.c_situacao = l.c_situacao
WHERE l.dt_processamento - l.dt_abertura <= 180 AND l.c_situacao <> 15 AND l.c_produto NOT IN (1402, 10016)
