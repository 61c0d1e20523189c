SELECT 'customer_products' AS table_name, count(*) AS row_count FROM customer_products
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'campaign_interactions', count(*) FROM campaign_interactions
