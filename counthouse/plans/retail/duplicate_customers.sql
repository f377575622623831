-- Compares every pair. Last names are similar if leaving out at most one character of each makes them equal.
WITH people AS (
    SELECT id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS surname,
           regexp_extract(lower(trim(email, ' ')), '^[^+@]*') AS mailbox
    FROM bank_customers
)
SELECT a.id AS customer_id, b.id AS other_id, a.mailbox = b.mailbox AND a.mailbox <> '' AS same_mailbox,
       a.given = b.given AND a.given <> '' AND list_bool_or([
           a.surname[:i] = b.surname[:i] AND list_has_any([a.surname[i + 1:], a.surname[i + 2:]],
                                                          [b.surname[i + 1:], b.surname[i + 2:]])
           FOR i IN range(length(a.surname) + 1)]) AS similar_name
FROM people a JOIN people b ON a.id < b.id AND (a.mailbox = b.mailbox OR a.given = b.given)
WHERE same_mailbox OR similar_name
