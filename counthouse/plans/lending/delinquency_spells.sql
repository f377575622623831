-- uses: loan_states
WITH bad_months AS (
    SELECT *, year(dt_processamento) * 12 + month(dt_processamento)
              - row_number() OVER (PARTITION BY num_operacao ORDER BY dt_processamento) AS island
    FROM loan_states WHERE c_situacao IN (11, 16)
), spells AS (
    SELECT num_operacao, latest, min(dt_processamento) AS first_date, max(dt_processamento) AS last_date,
           count(*)::INT AS month_count, max(vl_devedor) AS peak_owed, bool_or(c_situacao = 16) AS reached_litigation
    FROM bad_months GROUP BY num_operacao, latest, island
)
SELECT s.num_operacao, first_date, last_date,
       (row_number() OVER (PARTITION BY s.num_operacao ORDER BY first_date))::INT AS spell_no,
       month_count, peak_owed, reached_litigation,
       CASE WHEN last_date = s.latest THEN 'open' WHEN n.state IS NULL THEN 'gone'
            WHEN n.c_situacao = 15 THEN 'agreement' ELSE 'cured' END AS outcome
FROM spells s
LEFT JOIN loan_states n ON n.num_operacao = s.num_operacao AND n.dt_processamento = last_day(last_date + 1)
