-- The detail rows of every reporting date.
-- uses: enriched_loans, branch_paths
SELECT d.c_trim AS c_periodo, l.dt_processamento, b.*, 2 AS c_indicador,
       l.c_produto, l.d_produto, l.c_situacao, l.d_situacao,
       l.* EXCLUDE (dt_processamento, c_orgao_resp, c_produto, d_produto, c_situacao, d_situacao)
FROM enriched_loans l
JOIN branch_paths b ON b.c_orgao_resp = l.c_orgao_resp
JOIN lookup_lists d ON d.list_name = 'l_dia' AND d.c_dia = l.dt_processamento
