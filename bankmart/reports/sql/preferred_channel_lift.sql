SELECT
    *,
    clicked / contacts AS click_rate,
    clicked / contacts / nullif(sum(clicked) OVER alike / sum(contacts) OVER alike, 0) AS lift
FROM (
    SELECT
        preferred_channel, promotion_type, count(*) AS contacts,
        count(*) FILTER (click_status = 'yes') AS clicked
    FROM {{clean_contacts}} JOIN {{clean_customers}} USING (customer_id)
    WHERE preferred_channel IS NOT NULL AND promotion_type IS NOT NULL
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY preferred_channel)
