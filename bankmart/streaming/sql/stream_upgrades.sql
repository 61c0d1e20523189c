SELECT customer_id, max(gained_at) AS detected_at, count(gained_at)::INTEGER AS new_products
FROM (
    SELECT customer_id, product_id, first(delivered_at ORDER BY delivered_at NULLS FIRST) AS gained_at
    FROM (FROM {{tidy_holdings}} UNION ALL BY NAME FROM {{tidy_holding_updates}})
    WHERE customer_id IS NOT NULL AND product_id IN ('P001', 'P002')
    GROUP BY ALL
)
GROUP BY customer_id
HAVING count(*) = 2 AND count(gained_at) > 0
