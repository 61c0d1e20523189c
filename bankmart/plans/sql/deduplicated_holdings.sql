FROM customer_products AS r
QUALIFY row_number() OVER (
    PARTITION BY customer_id, product_id ORDER BY acquisition_date DESC NULLS FIRST, r
) = 1
