SELECT campaign_name, customer_id, age, gender, income, customer_duration, marital_status
FROM (SELECT DISTINCT * FROM {{contact_responses}} WHERE click_status = 'Yes')
LEFT JOIN {{dim_campaign}} USING (campaign_id)
LEFT JOIN {{customer_profiles}} USING (customer_id)
