WITH filled AS (
    SELECT * REPLACE (
        coalesce(customer_name, min(customer_name) OVER same) AS customer_name,
        coalesce(preferred_channel, min(preferred_channel) OVER same) AS preferred_channel,
        coalesce(city, min(city) OVER same) AS city,
        coalesce(gender, min(gender) OVER same) AS gender,
        coalesce(marital_status, min(marital_status) OVER same) AS marital_status
    )
    FROM $x
    WINDOW same AS (PARTITION BY customer_id)
)
SELECT * REPLACE (coalesce(preferred_channel, {{commonest_channel(FROM filled)}}) AS preferred_channel)
FROM filled
