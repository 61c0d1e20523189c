WITH calendar AS {{dim_calendar}}
SELECT
    {{title_case(product_id)}} AS product_id,
    customer_id,
    (SELECT date_key::INTEGER FROM calendar WHERE full_date = acquisition_date) AS acquisition_date_key
FROM {{silver_customer_products}}
