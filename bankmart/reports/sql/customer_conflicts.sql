WITH profiles AS (
    SELECT customer_id, lower(customer_name) AS customer_name, preferred_channel, city, gender, marital_status
    FROM {{tidy_holdings}}
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id, attribute, count(*) AS value_count,
    first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_rows
FROM (
    SELECT customer_id, attribute, cell, count(*) AS n
    FROM profiles UNPIVOT (cell FOR attribute IN (COLUMNS(* EXCLUDE (customer_id))))
    GROUP BY ALL
)
GROUP BY customer_id, attribute
HAVING count(*) > 1
