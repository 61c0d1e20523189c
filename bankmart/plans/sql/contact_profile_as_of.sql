WITH states AS (
    SELECT
        customer_id, delivered_at,
        last_value(city IGNORE NULLS) OVER so_far AS city,
        last_value(preferred_channel IGNORE NULLS) OVER so_far AS preferred_channel,
        last_value(marital_status IGNORE NULLS) OVER so_far AS marital_status
    FROM {{tidy_holding_updates}}
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY delivered_at, update_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_at ORDER BY update_id DESC) = 1
), contacts AS (
    SELECT DISTINCT customer_id, delivered_at, update_id, campaign_id, promotion_type, click_status
    FROM {{tidy_contact_updates}}
)
SELECT
    c.*,
    coalesce(s.city, k.city) AS city,
    coalesce(s.preferred_channel, k.preferred_channel) AS preferred_channel,
    coalesce(s.marital_status, k.marital_status) AS marital_status
FROM contacts AS c
ASOF LEFT JOIN states AS s ON s.customer_id = c.customer_id AND s.delivered_at <= c.delivered_at
LEFT JOIN {{clean_customers}} AS k ON k.customer_id = c.customer_id
