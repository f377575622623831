SELECT l.num_operacao, l.c_nic, l.dt_abertura, max(p.dt_processamento) AS dt_pre_aprov,
       (l.dt_abertura - max(p.dt_processamento))::INT AS days_before
FROM (SELECT DISTINCT num_operacao, c_nic, dt_abertura FROM operacoes_credito_cp_histo) l
LEFT JOIN (FROM preaprovados_nic_limites_histo WHERE c_categoria = 32 AND vl_risco_disponivel > 0) p
       ON p.c_nic = l.c_nic AND p.dt_processamento <= l.dt_abertura
GROUP BY l.num_operacao, l.c_nic, l.dt_abertura
