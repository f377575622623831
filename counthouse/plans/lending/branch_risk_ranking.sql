-- uses: borrower_monthly_indicator
WITH branches AS (
    SELECT dt_processamento, c_rede, c_orgao_resp, sum(numoper_total) AS total, sum(numoper_irreg) AS bad
    FROM borrower_monthly_indicator WHERE c_nivel = 4
    GROUP BY ALL HAVING total > 0
)
SELECT b.dt_processamento, b.c_rede, b.c_orgao_resp, b.total::BIGINT AS numoper_total,
       b.bad::BIGINT AS numoper_irreg, 100 * b.bad / b.total AS branch_pct,
       100 * sum(peer.bad) / sum(peer.total) AS network_pct, 100 * p.bad / p.total AS previous_pct,
       (1 + count(*) FILTER (peer.bad * b.total > b.bad * peer.total))::INT AS risk_rank
FROM branches b
JOIN branches peer ON peer.dt_processamento = b.dt_processamento AND peer.c_rede = b.c_rede
LEFT JOIN branches p ON p.c_rede = b.c_rede AND p.c_orgao_resp = b.c_orgao_resp
                    AND last_day(p.dt_processamento + 1) = b.dt_processamento
GROUP BY ALL
