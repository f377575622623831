-- The operations whose risk weight is estimated, and the weight that was delivered for them.
SELECT m.num_operacao, avg(w.vl_rw_rent) AS actual_weight
FROM (SELECT DISTINCT num_operacao, dt_referencia FROM operacoes_margens_histo) m
LEFT JOIN rentabilidade_be_rwa_histo w
       ON w.num_operacao = m.num_operacao::VARCHAR AND w.dt_processamento = m.dt_referencia
WHERE m.dt_referencia = DATE '2025-05-31' AND m.num_operacao IS NOT NULL
GROUP BY ALL
