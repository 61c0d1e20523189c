SELECT customer_id, product_id, acquisition_date, total_account_balance, total_liabilities, update_id
FROM (FROM {{tidy_holdings}} UNION ALL BY NAME FROM {{tidy_holding_updates}})
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, product_id
    ORDER BY acquisition_time DESC NULLS LAST, delivered_at DESC NULLS LAST, update_id DESC, raw
) = 1
