WITH contacts AS (
    SELECT *, EXISTS (
        FROM {{clean_holdings}} AS h
        WHERE h.customer_id = c.customer_id AND acquisition_date - c.click_date BETWEEN 0 AND 30
    ) AS then_acquired
    FROM {{clean_contacts}} AS c
)
SELECT
    campaign_id,
    budget,
    count(customer_id) AS contacted,
    count(*) FILTER (click_status = 'yes') AS clicked,
    count(*) FILTER (click_status = 'yes' AND then_acquired) AS converted,
    budget::DOUBLE / nullif(clicked, 0) AS cost_per_click,
    budget::DOUBLE / nullif(converted, 0) AS cost_per_conversion
FROM {{clean_campaigns}} LEFT JOIN contacts USING (campaign_id)
GROUP BY campaign_id, budget
