-- The margin rows of every date, with tranches numbered from the largest.
SELECT *, if(c_produto = 6867, row_number() OVER tranches, 1)::INT AS chave
FROM operacoes_margens_histo
WINDOW tranches AS (
    PARTITION BY dt_referencia, c_produto, num_operacao, c_nic
    ORDER BY vl_saldo_fim_periodo DESC NULLS FIRST, vl_saldo_medio DESC NULLS FIRST, vl_margem DESC NULLS FIRST,
             c_nuc DESC NULLS FIRST, c_moeda DESC NULLS FIRST, c_aplicacao DESC NULLS FIRST
)
