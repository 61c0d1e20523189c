WITH firsts AS (
    SELECT customer_id, product_id, min(acquisition_date) AS day
    FROM {{tidy_holdings}}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND acquisition_date IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT
        a.product_id,
        first(b.product_id ORDER BY b.day, b.product_id) AS next_product_id,
        min(b.day - a.day)::INTEGER AS days
    FROM firsts AS a
    LEFT JOIN firsts AS b
        ON b.customer_id = a.customer_id AND (b.day, b.product_id) > (a.day, a.product_id)
    GROUP BY a.customer_id, a.product_id
)
SELECT
    product_id, next_product_id, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_days
FROM steps
GROUP BY product_id, next_product_id
