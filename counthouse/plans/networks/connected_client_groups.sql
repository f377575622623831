-- uses: standing_loans
WITH RECURSIVE holdings AS (
    SELECT DISTINCT c_nuc, unnest(['person ' || c_nic, 'loan ' || num_operacao]) AS tie
    FROM operacoes_credito_cp_histo WHERE c_nuc NOT IN (0, 999999999)
), links(a, b) AS (
    SELECT DISTINCT x.c_nuc, y.c_nuc FROM holdings x JOIN holdings y USING (tie)
), reach(c_nuc, member) AS (
    SELECT c_nuc, c_nuc FROM holdings UNION SELECT c_nuc, b FROM reach JOIN links ON a = member
), units AS (
    SELECT c_nuc, min(member) AS group_id, count(*) AS group_size,
           (SELECT ifnull(sum(vl_devedor), 0)::DECIMAL(28, 2) FROM standing_loans s
            WHERE s.c_nuc = reach.c_nuc AND dt_processamento = DATE '2025-05-31') AS unit_owed
    FROM reach GROUP BY c_nuc
)
SELECT *, (sum(unit_owed) OVER (PARTITION BY group_id))::DECIMAL(28, 2) AS group_owed FROM units
