-- uses: settled_transfers
WITH RECURSIVE links AS (
    SELECT payer, payee, sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY payer) AS portion
    FROM settled_transfers GROUP BY payer, payee
), accounts AS (
    SELECT account_id, count(*) OVER () AS n FROM (SELECT payer AS account_id FROM links UNION SELECT payee FROM links)
), scores(iteration, account_id, n, score) AS (
    SELECT 0, account_id, n, 1 / n FROM accounts
    UNION ALL
    SELECT iteration + 1, account_id, n,
           0.15 / n + 0.85 * (ifnull(received, 0)
               + sum(if(account_id IN (SELECT payer FROM links), 0, score)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT payee, sum(score * portion) AS received FROM scores JOIN links ON payer = account_id
               GROUP BY payee) ON payee = account_id
    WHERE iteration < 20
)
SELECT account_id, score, (SELECT count(*) FROM links WHERE payee = account_id) AS payer_count
FROM scores
WHERE iteration = 20
