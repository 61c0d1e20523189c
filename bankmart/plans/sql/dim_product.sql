SELECT DISTINCT
    {{title_case(product_id)}} AS product_id,
    {{title_case(product_type)}} AS product_type,
    {{title_case(product_name)}} AS product_name
FROM {{silver_customer_products}}
