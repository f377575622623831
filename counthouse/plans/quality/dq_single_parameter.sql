SELECT dt_referencia, parameter_rows, count(*) AS margin_rows,
       ifnull(sum(vl_margem), 0)::DECIMAL(28, 2) AS margin_affected
FROM (SELECT *, (SELECT count(*) FROM lookup_lists p
                 WHERE p.list_name = 'rentabilidade_be_param'
                   AND p.dt_processamento = m.dt_referencia) AS parameter_rows
      FROM operacoes_margens_histo m)
WHERE dt_referencia IS NOT NULL AND parameter_rows <> 1
GROUP BY ALL
