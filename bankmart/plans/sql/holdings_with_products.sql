FROM {{converted_holdings}}
WHERE NOT {{is_number(product_id)}} AND lower(product_id) NOT IN ('undefined', 'nan', 'error')
