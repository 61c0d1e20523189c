SELECT
    date_trunc('month', acquisition_date)::DATE AS month_start, c.city,
    count(*) AS acquisitions, count(*) FILTER (product_id = 'P003') AS card_acquisitions
FROM {{clean_holdings}} AS h JOIN {{clean_customers}} AS c USING (customer_id)
GROUP BY ALL
