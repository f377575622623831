-- uses: duplicate_customers
WITH RECURSIVE links(a, b) AS (
    SELECT customer_id, other_id FROM duplicate_customers UNION SELECT other_id, customer_id FROM duplicate_customers
), reach(customer_id, member) AS (
    SELECT a, a FROM links UNION SELECT customer_id, b FROM reach JOIN links ON a = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
