SELECT
    CASE grouping(city, gender) WHEN 1 THEN 'city' WHEN 2 THEN 'marital_gender' ELSE 'total' END AS breakdown,
    city, marital_status, gender, count(*) AS customers,
    avg(age) AS mean_age, avg(tenure) AS mean_tenure, avg(income) AS mean_income
FROM {{clean_customers}}
WHERE customer_id IN (
    SELECT customer_id FROM {{clean_holdings}}
    WHERE product_id IN ('P001', 'P002')
    GROUP BY customer_id HAVING count(*) = 2
)
GROUP BY GROUPING SETS ((city), (marital_status, gender), ())
