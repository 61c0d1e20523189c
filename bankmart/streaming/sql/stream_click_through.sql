SELECT
    campaign_id,
    campaign_name,
    count(DISTINCT customer_id) AS contacted,
    count(DISTINCT customer_id) FILTER (click_status = 'yes') AS clicked,
    ((2000 * clicked + contacted) // (2 * contacted) * 0.1)::DECIMAL(4, 1) AS click_through_ratio
FROM {{tidy_contacts}} LEFT JOIN {{clean_campaigns}} USING (campaign_id)
WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY campaign_id, campaign_name
