SELECT
    trim(w.product_id, ' ') AS product_id,
    {{listed_date(w.acquisition_date)}} AS acquisition_date,
    if(regexp_full_match(w.customer_id, 'C[0-9]{9}'), w.customer_id, NULL) AS customer_id,
    trim(w.customer_name, ' ') AS customer_name,
    {{whole_amount(w.total_account_balance)}} AS total_account_balance,
    {{whole_amount(w.total_liabilities)}} AS total_liabilities,
    lower(trim(w.preferred_channel, ' ')) AS preferred_channel,
    {{listed_date(w.dob)}} AS date_of_birth,
    lower(trim(w.city, ' ')) AS city,
    lower(trim(w.gender, ' ')) AS gender,
    {{whole_amount(w.income)}} AS income,
    {{listed_date(w.join_date)}} AS join_date,
    lower(trim(w.marital_status, ' ')) AS marital_status
FROM {{deduplicated_holdings}} AS w
