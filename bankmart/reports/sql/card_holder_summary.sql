SELECT
    gender, marital_status, count(*) AS customers,
    avg(age) AS mean_age, avg(tenure) AS mean_tenure, avg(income) AS mean_income
FROM {{clean_customers}}
WHERE customer_id IN (SELECT customer_id FROM {{clean_holdings}} WHERE product_id = 'P003')
GROUP BY ALL
