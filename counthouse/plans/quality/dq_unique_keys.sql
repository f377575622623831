SELECT table_name, key_id, key_date, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'operacoes_credito_cp_histo', num_operacao, dt_processamento, to_json(t) FROM operacoes_credito_cp_histo t
    UNION ALL SELECT 'nuc_histo', c_nuc::VARCHAR, dt_processamento, to_json(t) FROM nuc_histo t
    UNION ALL SELECT 'operacoes_margens_histo', num_operacao::VARCHAR, dt_referencia, to_json(t)
              FROM operacoes_margens_histo t
    UNION ALL SELECT 'a_resumo_nuc_fm', nuc::VARCHAR, NULL, to_json(t) FROM a_resumo_nuc_fm t
) AS keyed(table_name, key_id, key_date, whole_row)
GROUP BY ALL
HAVING count(*) > 1
