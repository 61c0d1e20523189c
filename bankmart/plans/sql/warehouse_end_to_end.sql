-- The loaded rows take the names of the raw tables, and so take their place in the later layers.
WITH loaded AS (
    FROM {{data_lines}} WHERE cells IS NOT NULL
), customer_products AS {{bronze_customer_products}},
campaigns (campaign_id, campaign_name, launch_date, budget, channel, status) AS (
    SELECT cells[1], cells[2], cells[3], cells[4], cells[5], cells[6]
    FROM loaded WHERE feed = 'campaigns'
), campaign_interactions (customer_id, campaign_id, promotion_type, sent_date, click_status, click_date) AS (
    SELECT cells[1], cells[2], cells[3], cells[4], cells[5], cells[6]
    FROM loaded WHERE feed = 'campaign_interactions'
), cleaned AS {{silver_build}}
SELECT 'bronze' AS layer, table_name, bronze_rows AS row_count FROM cleaned
UNION ALL SELECT 'silver', table_name, silver_rows FROM cleaned
UNION ALL SELECT 'gold', table_name, row_count FROM {{gold_build}}
