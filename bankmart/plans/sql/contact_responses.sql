SELECT campaign_id, customer_id, {{title_case(click_status)}} AS click_status
FROM {{silver_campaign_interactions}}
