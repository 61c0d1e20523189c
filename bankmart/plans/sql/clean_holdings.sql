WITH latest AS (FROM {{ranked_holdings}} WHERE customer_id IS NOT NULL AND recency = 1)
SELECT
    customer_id, product_id, product_type, product_name, acquisition_date, customer_name,
    total_account_balance, total_liabilities, preferred_channel, date_of_birth, city, gender, income,
    join_date, marital_status
FROM {{with_profiles_filled(FROM latest)}}
LEFT JOIN {{product_catalogue}} USING (product_id)
WHERE NOT has_placeholder
