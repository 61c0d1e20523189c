SELECT product_id, product_type, product_name, count(*) AS row_count
FROM (SELECT trim(product_id, ' ') AS product_id FROM customer_products)
LEFT JOIN {{product_catalogue}} USING (product_id)
GROUP BY ALL
