WITH holdings AS {{silver_customer_products}}, totals AS (
    SELECT
        customer_id,
        try_cast(sum(total_account_balance) AS DECIMAL(12, 2)) AS assets,
        try_cast(sum(total_liabilities) AS DECIMAL(12, 2)) AS liabilities,
        {{mean_to_the_cent(income)}} AS mean_income
    FROM holdings
    GROUP BY customer_id
)
SELECT DISTINCT
    customer_id,
    {{title_case(customer_name)}} AS customer_name,
    assets AS total_assets,
    liabilities AS total_liabilities,
    {{title_case(preferred_channel)}} AS preferred_channel,
    strftime(date_of_birth, '%Y%m%d') AS date_of_birth_key,
    {{title_case(city)}} AS city,
    {{title_case(gender)}} AS gender,
    mean_income AS income,
    strftime(join_date, '%Y%m%d') AS join_date_key,
    {{title_case(marital_status)}} AS marital_status
FROM holdings JOIN totals USING (customer_id)
