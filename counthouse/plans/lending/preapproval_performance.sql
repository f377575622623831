-- uses: standing_loans, preapproval_asof
WITH earliest AS (
    SELECT *, num_operacao IN (SELECT num_operacao FROM operacoes_credito_cp_histo WHERE c_situacao IN (11, 16)) AS bad
    FROM standing_loans
    QUALIFY dt_processamento = min(dt_processamento) OVER (PARTITION BY num_operacao)
)
SELECT date_trunc('month', dt_abertura)::DATE AS opening_month,
       CASE WHEN days_before <= 90 THEN 'recent' WHEN days_before > 90 THEN 'old' ELSE 'none' END AS preapproval,
       count(*) AS loans, count(*) FILTER (bad) AS bad_loans,
       sum(coalesce(vl_emprestimo, 0))::DECIMAL(28, 2) AS granted,
       100 * count(*) FILTER (bad) / count(*) AS bad_pct
FROM earliest LEFT JOIN preapproval_asof USING (num_operacao, c_nic, dt_abertura)
WHERE dt_abertura IS NOT NULL
GROUP BY ALL
