WITH held AS (
    SELECT
        customer_id,
        string_agg(product_id, ',' ORDER BY product_id) AS products,
        min(acquisition_date) AS first_acquired,
        max(acquisition_date) AS last_acquired,
        count(*) FILTER (product_id IN ('P001', 'P002')) = 2 AS upgraded
    FROM {{clean_holdings}}
    GROUP BY customer_id
)
SELECT
    customer_id,
    (coalesce(total_assets, 0) - coalesce(total_liabilities, 0))::DECIMAL(18, 2) AS net_position,
    products, first_acquired, last_acquired, upgraded,
    count(campaign_id) AS campaigns_contacted,
    count(*) FILTER (click_status = 'yes') AS campaigns_clicked,
    max(click_date) FILTER (click_status = 'yes') AS last_click_date
FROM {{clean_customers}}
JOIN held USING (customer_id)
LEFT JOIN {{clean_contacts}} USING (customer_id)
GROUP BY ALL
