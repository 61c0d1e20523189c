SELECT
    campaign_id,
    campaign_name,
    count(*) AS contacts,
    count(*) FILTER (click_status = 'yes') AS clickers,
    ((2000 * clickers + contacts) // (2 * contacts) * 0.1)::DECIMAL(4, 1) AS click_through_ratio,
    avg(age) FILTER (click_status = 'yes') AS mean_age,
    avg(tenure) FILTER (click_status = 'yes') AS mean_tenure,
    avg(income) FILTER (click_status = 'yes') AS mean_income
FROM {{clean_contacts}}
LEFT JOIN {{clean_campaigns}} USING (campaign_id)
LEFT JOIN {{clean_customers}} USING (customer_id)
GROUP BY campaign_id, campaign_name
