SELECT
    *, {{completed_years(date_of_birth)}} AS age, {{completed_years(join_date)}} AS tenure
FROM (
    SELECT
        customer_id,
        min(customer_name) AS customer_name,
        min(preferred_channel) AS preferred_channel,
        min(city) AS city,
        min(gender) AS gender,
        min(marital_status) AS marital_status,
        min(date_of_birth) AS date_of_birth,
        min(join_date) AS join_date,
        sum(total_account_balance)::DECIMAL(18, 2) AS total_assets,
        sum(total_liabilities)::DECIMAL(18, 2) AS total_liabilities,
        {{mean_to_the_cent(income)}} AS income
    FROM {{clean_holdings}}
    GROUP BY customer_id
)
