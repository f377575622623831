-- Standing rows on month-ends, with their state.
-- uses: standing_loans
SELECT *, CASE c_situacao WHEN 11 THEN 'delinquent' WHEN 16 THEN 'litigation' WHEN 15 THEN 'agreement'
                          ELSE 'regular' END AS state,
       last_day(dt_processamento + 1) AS next_month_end, max(dt_processamento) OVER () AS latest
FROM standing_loans
WHERE dt_processamento = last_day(dt_processamento)
