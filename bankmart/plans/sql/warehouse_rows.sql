-- Every row of silver and gold as text, with its table.
SELECT 'silver' AS layer, 'customer_products' AS table_name, to_json(t)::VARCHAR AS whole_row FROM {{silver_customer_products}} AS t
UNION ALL SELECT 'silver', 'campaigns', to_json(t)::VARCHAR FROM {{silver_campaigns}} AS t
UNION ALL SELECT 'silver', 'campaign_interactions', to_json(t)::VARCHAR FROM {{silver_campaign_interactions}} AS t
UNION ALL SELECT 'gold', 'dim_calendar', to_json(t)::VARCHAR FROM {{dim_calendar}} AS t
UNION ALL SELECT 'gold', 'dim_campaign', to_json(t)::VARCHAR FROM {{dim_campaign}} AS t
UNION ALL SELECT 'gold', 'dim_product', to_json(t)::VARCHAR FROM {{dim_product}} AS t
UNION ALL SELECT 'gold', 'dim_customer', to_json(t)::VARCHAR FROM {{dim_customer}} AS t
UNION ALL SELECT 'gold', 'fact_campaign_interaction', to_json(t)::VARCHAR FROM {{fact_campaign_interaction}} AS t
UNION ALL SELECT 'gold', 'fact_product_acquisition', to_json(t)::VARCHAR FROM {{fact_product_acquisition}} AS t
