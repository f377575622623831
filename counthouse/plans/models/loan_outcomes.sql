-- The loans that the delinquency model scores, and whether they went bad.
-- uses: standing_loans
SELECT num_operacao, EXISTS (
    FROM operacoes_credito_cp_histo later
    WHERE later.num_operacao = l.num_operacao AND later.c_situacao IN (11, 16)
      AND later.dt_processamento BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
) AS went_bad
FROM standing_loans l
WHERE dt_processamento = DATE '2025-03-31' AND c_situacao IN (1, 2)
