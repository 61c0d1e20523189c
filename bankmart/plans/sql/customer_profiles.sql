SELECT
    customer_id,
    if(born <= DATE '2026-02-28', {{completed_years(born)}}, NULL) AS age,
    gender, income, city, age AS customer_duration, marital_status
FROM (SELECT *, strptime(date_of_birth_key, '%Y%m%d')::DATE AS born FROM {{dim_customer}})
