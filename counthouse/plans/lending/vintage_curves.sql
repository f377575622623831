WITH operations AS (
    SELECT date_trunc('month', min(dt_abertura))::DATE AS vintage,
           min(dt_processamento) FILTER (c_situacao IN (11, 16)) AS first_bad
    FROM operacoes_credito_cp_histo WHERE num_operacao IS NOT NULL GROUP BY num_operacao
), month_ends AS (
    SELECT DISTINCT dt_processamento FROM operacoes_credito_cp_histo WHERE dt_processamento = last_day(dt_processamento)
)
SELECT vintage, dt_processamento, date_diff('month', vintage, dt_processamento)::INT AS months_on_book,
       count(*) AS loans, count(*) FILTER (first_bad <= dt_processamento) AS bad_loans,
       100 * bad_loans / loans AS bad_pct
FROM operations JOIN month_ends ON dt_processamento >= vintage
GROUP BY vintage, dt_processamento
