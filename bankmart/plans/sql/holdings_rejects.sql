SELECT
    raw.product_id, raw.customer_id, raw.acquisition_date, raw.total_account_balance,
    raw.total_liabilities, reason
FROM (
    SELECT raw, 'bad_product' AS reason
    FROM {{tidy_holdings}}
    WHERE product_id IS NULL OR {{is_number(product_id)}}
    UNION ALL
    SELECT raw, CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN recency > 1 THEN 'superseded'
        WHEN has_placeholder THEN 'placeholder_amount'
    END
    FROM {{ranked_holdings}}
)
WHERE reason IS NOT NULL
