WITH RECURSIVE operations AS (
    SELECT num_operacao, min(num_operacao_ant) AS predecessor, min(dt_abertura) AS opened
    FROM operacoes_credito_cp_histo WHERE num_operacao IS NOT NULL GROUP BY ALL
), walks(origin, reached, passed) AS (
    SELECT num_operacao, num_operacao, []::VARCHAR[] FROM operations
    UNION ALL
    SELECT origin, predecessor, list_append(passed, reached)
    FROM walks JOIN operations ON num_operacao = reached
    WHERE predecessor IS NOT NULL AND NOT list_contains(passed, reached)
), roots AS (
    SELECT origin, reached, len(passed)::INT AS renewals, opened
    FROM walks LEFT JOIN operations ON num_operacao = reached
    WHERE predecessor IS NULL
)
SELECT num_operacao, reached AS root_operation, renewals, roots.opened AS root_opened, reached IS NULL AS in_circle
FROM operations LEFT JOIN roots ON origin = num_operacao
