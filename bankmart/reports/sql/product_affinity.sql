WITH held AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM {{clean_holdings}}
)
SELECT
    a.product_id,
    b.product_id AS other_product_id,
    count(*) AS both_holders,
    count(*) / a.holders AS confidence,
    count(*) / a.holders / b.holders * (SELECT count(DISTINCT customer_id) FROM held) AS lift
FROM held AS a JOIN held AS b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
