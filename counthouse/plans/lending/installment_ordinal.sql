WITH firsts AS (
    SELECT num_operacao, min(dt_ult_prest) AS first_installment
    FROM operacoes_credito_cp_histo
    WHERE num_operacao IS NOT NULL AND dt_ult_prest > DATE '1900-01-01'
    GROUP BY ALL
), entries AS (
    SELECT DISTINCT num_operacao, dt_processamento, dt_abertura, c_situacao,
           max(dt_processamento) OVER (PARTITION BY num_operacao) AS latest
    FROM operacoes_credito_cp_histo JOIN firsts USING (num_operacao)
    WHERE dt_processamento >= first_installment
      AND dt_processamento IN (SELECT prox_fim_mes FROM lookup_lists WHERE list_name = 't_dia')
)
SELECT num_operacao, first_installment,
       if(count(latest) = 0, 0, 1 + count(*) FILTER (dt_processamento < latest))::INT AS num_ult_prest
FROM firsts LEFT JOIN entries USING (num_operacao)
GROUP BY ALL
