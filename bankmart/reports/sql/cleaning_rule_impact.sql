SELECT
    customer_id,
    CASE
        WHEN gold.customer_id IS NULL THEN 'added'
        WHEN clean.customer_id IS NULL THEN 'removed'
        WHEN n > 1 THEN 'merged'
        WHEN gold.total_assets IS DISTINCT FROM clean.total_assets THEN 'assets'
    END AS difference,
    coalesce(n, 0) AS old_rows,
    gold.total_assets::DECIMAL(18, 2) AS old_assets,
    clean.total_assets AS new_assets
FROM (SELECT customer_id, total_assets, count(*) AS n FROM {{dim_customer}} GROUP BY ALL) AS gold
FULL JOIN {{clean_customers}} AS clean USING (customer_id)
WHERE difference IS NOT NULL
