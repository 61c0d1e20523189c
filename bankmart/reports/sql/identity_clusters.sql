WITH RECURSIVE aliases AS (
    SELECT DISTINCT customer_id, upper(customer_name) AS match_name, date_of_birth
    FROM {{tidy_holdings}}
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS reached, b.customer_id AS next_id
    FROM aliases AS a JOIN aliases AS b USING (match_name, date_of_birth)
), reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM aliases
    UNION
    SELECT customer_id, next_id FROM reachable JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
