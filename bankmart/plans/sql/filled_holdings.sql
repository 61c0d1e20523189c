WITH gappy AS (
    SELECT * REPLACE (
        {{without_junk(customer_name)}} AS customer_name,
        {{without_junk(preferred_channel)}} AS preferred_channel,
        {{without_junk(city)}} AS city,
        {{without_junk(gender)}} AS gender,
        {{without_junk(marital_status)}} AS marital_status
    )
    FROM {{identified_holdings}}
)
FROM {{with_profiles_filled(FROM gappy)}}
