SELECT
    customer_id,
    min(acquisition_date) FILTER (product_id = 'P002') AS basic_date,
    min(acquisition_date) FILTER (product_id = 'P001') AS premium_date
FROM {{tidy_holdings}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
