-- The tidy values of holding rows, beside the raw row.
SELECT
    r AS raw,
    {{tidy_customer_id(r.customer_id)}} AS customer_id,
    {{tidy_code(r.product_id)}} AS product_id,
    {{tidy_time(r.acquisition_date)}} AS acquisition_time,
    acquisition_time::DATE AS acquisition_date,
    {{tidy_name(r.customer_name)}} AS customer_name,
    {{tidy_amount(r.total_account_balance)}} AS total_account_balance,
    {{tidy_amount(r.total_liabilities)}} AS total_liabilities,
    {{tidy_label(r.preferred_channel)}} AS preferred_channel,
    {{tidy_time(r.dob)}}::DATE AS date_of_birth,
    {{tidy_label(r.city)}} AS city,
    {{tidy_gender(r.gender)}} AS gender,
    {{tidy_amount(r.income)}} AS income,
    {{tidy_time(r.join_date)}}::DATE AS join_date,
    {{tidy_label(r.marital_status)}} AS marital_status
FROM $x AS r
