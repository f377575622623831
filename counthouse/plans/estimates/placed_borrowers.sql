-- Each borrower in each quarter, with every branch path that they count under.
SELECT DISTINCT c_nic, date_trunc('quarter', l.dt_processamento)::DATE AS quarter_start,
       c_rede, c_regiao, c_area, b.c_orgao_resp
FROM operacoes_credito_cp_histo l
JOIN nuc_histo u USING (c_nuc, dt_processamento)
JOIN lookup_lists b ON list_name = 'l_orgao' AND b.c_orgao_resp = u.c_orgao_resp
WHERE c_nic IS NOT NULL
