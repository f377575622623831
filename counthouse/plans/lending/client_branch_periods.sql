WITH dated AS (
    SELECT c_nuc, dt_processamento, min(c_orgao_resp) AS c_orgao_resp
    FROM nuc_histo WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY c_nuc ORDER BY dt_processamento)
            - row_number() OVER (PARTITION BY c_nuc, c_orgao_resp ORDER BY dt_processamento) AS island
    FROM dated
), periods AS (
    SELECT c_nuc, c_orgao_resp, min(dt_processamento) AS valid_from, count(*)::INT AS date_count
    FROM islands GROUP BY c_nuc, c_orgao_resp, island
)
SELECT c_nuc, valid_from, c_orgao_resp, lead(valid_from) OVER w AS valid_to, date_count,
       lag(c_orgao_resp) OVER w AS previous_branch
FROM periods
WINDOW w AS (PARTITION BY c_nuc ORDER BY valid_from)
