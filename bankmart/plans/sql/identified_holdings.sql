WITH checked AS {{holdings_with_products}}
FROM {{with_ids_recovered(FROM checked)}}
WHERE customer_id IS NOT NULL
