WITH patches AS (
    SELECT
        customer_id AS id,
        last(city ORDER BY delivered_at, update_id) FILTER (city IS NOT NULL) AS new_city,
        last(preferred_channel ORDER BY delivered_at, update_id)
            FILTER (preferred_channel IS NOT NULL) AS new_channel,
        last(marital_status ORDER BY delivered_at, update_id)
            FILTER (marital_status IS NOT NULL) AS new_status
    FROM {{tidy_holding_updates}}
    GROUP BY customer_id
)
SELECT
    customer_id,
    product_id,
    coalesce(new_city, city) AS city,
    coalesce(new_channel, preferred_channel) AS preferred_channel,
    coalesce(new_status, marital_status) AS marital_status,
    list_count([new_city, new_channel, new_status])::INTEGER AS patched_cells
FROM customer_products
LEFT JOIN patches ON id = {{tidy_customer_id(customer_id)}}
