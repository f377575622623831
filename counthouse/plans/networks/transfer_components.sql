-- The smallest id spreads along the links until nothing changes.
-- uses: settled_transfers
WITH RECURSIVE links(a, b) AS (
    SELECT payer, payee FROM settled_transfers UNION SELECT payee, payer FROM settled_transfers
), labels(account_id, network_id) USING KEY (account_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.network_id)
    FROM labels changed JOIN links ON a = changed.account_id JOIN recurring.labels known ON known.account_id = b
    WHERE changed.network_id < known.network_id
    GROUP BY b
), turnover AS (
    SELECT network_id, sum(amount)::DECIMAL(28, 2) AS network_amount
    FROM settled_transfers JOIN labels ON account_id = payer GROUP BY ALL
)
SELECT account_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, network_amount
FROM labels JOIN turnover USING (network_id)
