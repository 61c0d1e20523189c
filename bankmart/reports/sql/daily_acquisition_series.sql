SELECT
    product_id,
    full_date,
    sum(if(acquisition_date = full_date, n, 0))::BIGINT AS acquisitions,
    sum(if(full_date - acquisition_date BETWEEN 0 AND 27, n, 0))::BIGINT AS trailing_28_days,
    sum(if(acquisition_date <= full_date, n, 0))::BIGINT AS running_total
FROM (
    SELECT *, unnest(generate_series(DATE '2024-03-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT product_id, acquisition_date, count(*) AS n FROM {{clean_holdings}} GROUP BY ALL)
)
GROUP BY ALL
