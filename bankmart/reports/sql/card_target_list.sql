SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY income DESC, customer_id))::INTEGER AS city_rank,
    customer_id, income, preferred_channel
FROM {{clean_customers}}
WHERE city IS NOT NULL AND income IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM {{clean_holdings}} WHERE product_id = 'P003')
    AND customer_id NOT IN (SELECT customer_id FROM {{clean_contacts}} WHERE campaign_id = 'CC2025')
QUALIFY city_rank <= 50
