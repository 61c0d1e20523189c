SELECT
    campaign_id, gender, count(*) AS clickers,
    count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS share
FROM {{clean_contacts}} LEFT JOIN {{clean_customers}} USING (customer_id)
WHERE click_status = 'yes'
GROUP BY campaign_id, gender
