SELECT product_type, strptime(lpad(acquisition_date_key::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS full_date, city
FROM {{fact_product_acquisition}}
JOIN {{dim_product}} USING (product_id)
JOIN {{dim_customer}} USING (customer_id)
