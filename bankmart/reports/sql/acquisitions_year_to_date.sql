SELECT
    product_id, product_type,
    count(*) FILTER (acquisition_date BETWEEN '2025-01-01' AND '2025-02-28') AS acquisitions
FROM {{clean_holdings}}
GROUP BY ALL
