-- Branches with the labels of their area, region and network.
SELECT n.c_rede, n.d_rede, r.c_regiao, r.d_regiao, a.c_area, a.d_area, b.c_orgao_resp, b.d_orgao_resp
FROM lookup_lists b
JOIN lookup_lists a ON a.list_name = 'l_area' AND a.c_area = b.c_area
JOIN lookup_lists r ON r.list_name = 'l_regiao' AND r.c_regiao = b.c_regiao
JOIN lookup_lists n ON n.list_name = 'l_rede' AND n.c_rede = b.c_rede
WHERE b.list_name = 'l_orgao'
