WITH acquisitions AS {{fact_product_acquisition}}
SELECT customer_id FROM acquisitions WHERE product_id = 'P002'
INTERSECT
SELECT customer_id FROM acquisitions WHERE product_id = 'P001'
