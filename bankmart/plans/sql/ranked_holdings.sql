-- Tidy holdings with a real product, ids recovered, numbered per customer and product from the latest.
WITH checked AS (FROM {{tidy_holdings}} WHERE NOT {{is_number(product_id)}})
SELECT
    *,
    row_number() OVER (
        PARTITION BY customer_id, product_id ORDER BY acquisition_time DESC NULLS LAST, raw
    ) AS recency,
    coalesce({{cent_amount(raw.total_account_balance)}}, 0) IN (-9999, 999999999)
        OR coalesce({{cent_amount(raw.total_liabilities)}}, 0) IN (-9999, 999999999) AS has_placeholder
FROM {{with_ids_recovered(FROM checked)}}
