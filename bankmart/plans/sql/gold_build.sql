SELECT 'dim_calendar' AS table_name, count(*) AS row_count FROM {{dim_calendar}}
UNION ALL SELECT 'dim_campaign', count(*) FROM {{dim_campaign}}
UNION ALL SELECT 'dim_product', count(*) FROM {{dim_product}}
UNION ALL SELECT 'dim_customer', count(*) FROM {{dim_customer}}
UNION ALL SELECT 'fact_campaign_interaction', count(*) FROM {{silver_campaign_interactions}}
UNION ALL SELECT 'fact_product_acquisition', count(*) FROM {{silver_customer_products}}
