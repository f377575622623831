-- The row that counts for each operation and reporting date.
SELECT * FROM operacoes_credito_cp_histo
WHERE num_operacao IS NOT NULL AND dt_processamento IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY num_operacao, dt_processamento
    ORDER BY dt_carregamento DESC NULLS LAST, num_operacao_ant, c_nuc, c_nic, c_produto, c_situacao,
             vl_emprestimo, vl_devedor, vl_total_util, num_total_prest, prazo_carencia, prazo_amortiz,
             c_period_cobr_utiliz, dt_abertura, dt_vencimento, dt_prim_utilizacao, dt_ult_prest,
             dt_prox_prest, dt_ini_incump
) = 1
