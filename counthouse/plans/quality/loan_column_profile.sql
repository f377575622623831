WITH cells AS (
    SELECT dt_processamento, unnest(json_keys(to_json(l))) AS column_name, unnest(to_json(l) ->> '$.*') AS cell
    FROM operacoes_credito_cp_histo l
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY dt_processamento, column_name, cell) AS frequency
    FROM cells WHERE column_name <> 'dt_processamento'
)
SELECT dt_processamento, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (starts_with(column_name, 'dt_') AND cell = '1900-01-01') AS sentinel_count,
       count(DISTINCT cell) AS distinct_count, max(frequency) AS top_count
FROM counted
GROUP BY ALL
