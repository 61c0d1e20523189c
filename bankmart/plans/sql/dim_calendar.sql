WITH holdings AS {{silver_customer_products}}
SELECT * REPLACE (
    isodow(full_date) = 1 AS is_weekend,
    dayname(full_date) AS month_name,
    monthname(full_date) AS day_name
)
FROM {{calendar_of(FROM holdings)}}
