-- The margin rows that count as revenue, once per listing of their unit.
-- uses: sequenced_margins
SELECT strftime(dt_referencia, '%Y%m')::INT AS c_mes, num_contribuinte,
       m.* REPLACE (num_operacao::VARCHAR AS num_operacao)
FROM sequenced_margins m JOIN a_resumo_nuc_fm ON nuc = c_nuc
WHERE c_nuc NOT IN (0, 999999999)
  AND (vl_margem <> 0 OR c_aplicacao IN ('ESTRANG', 'GARANTIAS') AND vl_saldo_medio <> 0)
