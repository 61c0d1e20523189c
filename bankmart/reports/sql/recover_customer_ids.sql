SELECT
    upper(customer_name) AS match_name, date_of_birth,
    count(*) - count(customer_id) AS missing_rows,
    count(DISTINCT customer_id) AS candidate_ids, min(customer_id) AS recovered_id
FROM {{tidy_holdings}}
WHERE customer_name IS NOT NULL AND date_of_birth IS NOT NULL
GROUP BY match_name, date_of_birth
HAVING missing_rows > 0
