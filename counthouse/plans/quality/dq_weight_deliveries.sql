SELECT *, (dt_referencia - last_delivery)::INT AS days_old
FROM (
    SELECT dt_referencia, count(*) AS margin_rows,
           (SELECT max(dt_processamento) FROM rentabilidade_be_rwa_histo
            WHERE dt_processamento <= dt_referencia) AS last_delivery
    FROM operacoes_margens_histo
    WHERE dt_referencia IS NOT NULL
    GROUP BY dt_referencia
)
WHERE last_delivery IS DISTINCT FROM dt_referencia
