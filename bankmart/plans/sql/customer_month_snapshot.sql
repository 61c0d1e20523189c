WITH months AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2023-01-01', DATE '2025-02-01', INTERVAL 1 MONTH) AS series (month)
), messages AS (
    FROM {{tidy_contacts}} WHERE campaign_id IS NOT NULL
), events AS (
    SELECT customer_id, 'acquisition' AS kind, product_id AS subject, acquisition_date AS happened
    FROM {{clean_holdings}}
    UNION SELECT customer_id, 'contact', campaign_id, sent_date FROM messages
    UNION SELECT customer_id, 'click', campaign_id, click_date FROM messages WHERE click_status = 'yes'
)
SELECT
    c.customer_id,
    month_end,
    count(*) FILTER (kind = 'acquisition') AS products_held,
    count(*) FILTER (kind = 'acquisition' AND last_day(happened) = month_end) AS products_acquired,
    count(*) FILTER (kind = 'contact' AND last_day(happened) = month_end) AS contacts,
    count(*) FILTER (kind = 'click' AND last_day(happened) = month_end) AS clicks,
    (month_end - max(happened) FILTER (kind = 'click'))::INTEGER AS days_since_click
FROM {{clean_customers}} AS c
JOIN months ON month_end >= coalesce(c.join_date, month_end)
LEFT JOIN events AS e ON e.customer_id = c.customer_id AND happened <= month_end
GROUP BY c.customer_id, month_end
