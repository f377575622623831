-- uses: branch_paths
WITH judged AS (
    SELECT dt_processamento, vl_devedor, CASE
        WHEN dt_abertura IS NULL OR dt_processamento - dt_abertura > 180 THEN 'not_recent'
        WHEN c_situacao = 15 OR NOT EXISTS (
            FROM lookup_lists s WHERE s.list_name = 'l_situacao' AND s.c_situacao = l.c_situacao
        ) THEN 'situation'
        WHEN c_produto IS NULL OR c_produto IN (1249, 1402, 1403, 1808, 1809, 1873, 1874, 10016) THEN 'product'
        WHEN NOT EXISTS (
            FROM lookup_lists p
            WHERE p.list_name = 'l_produto_histo' AND p.c_produto = l.c_produto
              AND p.dt_referencia = l.dt_processamento AND p.c_subfammis NOT IN (28, 40, 51, 52, 53)
        ) THEN 'subfamily'
        WHEN NOT EXISTS (
            FROM nuc_histo u WHERE u.c_nuc = l.c_nuc AND u.dt_processamento = l.dt_processamento
        ) THEN 'no_unit'
        WHEN NOT EXISTS (
            FROM nuc_histo u JOIN branch_paths USING (c_orgao_resp)
            WHERE u.c_nuc = l.c_nuc AND u.dt_processamento = l.dt_processamento
        ) THEN 'no_hierarchy'
        ELSE 'kept' END AS outcome
    FROM operacoes_credito_cp_histo l
    WHERE dt_processamento IS NOT NULL
)
SELECT dt_processamento, outcome, count(*) AS loan_rows, sum(coalesce(vl_devedor, 0))::DECIMAL(28, 2) AS owed
FROM judged
GROUP BY ALL
