SELECT * EXCLUDE (city)
FROM {{customer_profiles}}
WHERE customer_id IN (
    SELECT customer_id
    FROM {{fact_product_acquisition}} JOIN {{dim_product}} USING (product_id)
    WHERE product_type = 'Term Credit Card'
)
