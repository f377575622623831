-- uses: standing_loans
WITH summed AS (
    SELECT num_operacao, dt_processamento, c_nuc, c_produto, c_situacao, vl_devedor,
           (SELECT sum(vl_margem) FROM operacoes_margens_histo m
            WHERE m.num_operacao::VARCHAR = l.num_operacao AND dt_referencia = l.dt_processamento
           )::DECIMAL(28, 2) AS margin,
           w.rwa::DECIMAL(28, 2) AS rwa, w.impairment::DECIMAL(28, 2) AS impairment
    FROM standing_loans l,
         LATERAL (SELECT sum(vl_rwa) AS rwa, sum(vl_imparidade) AS impairment
                  FROM rentabilidade_be_rwa_histo r
                  WHERE r.num_operacao = l.num_operacao AND r.dt_processamento = l.dt_processamento
                    AND key_dgr NOT LIKE '%f') w
    WHERE dt_processamento = last_day(dt_processamento)
), charged AS (
    SELECT *, (impairment - (SELECT arg_max(e.impairment, e.dt_processamento) FROM summed e
                             WHERE e.num_operacao = s.num_operacao AND e.dt_processamento < s.dt_processamento
                               AND e.impairment IS NOT NULL))::DECIMAL(28, 2) AS impairment_charge
    FROM summed s
)
SELECT *, (sum(coalesce(margin, 0) - coalesce(impairment_charge, 0))
           OVER (PARTITION BY num_operacao ORDER BY dt_processamento))::DECIMAL(28, 2) AS net_to_date
FROM charged
