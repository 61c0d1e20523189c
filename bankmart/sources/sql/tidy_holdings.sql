FROM {{tidy_holding_rows(FROM customer_products)}}
