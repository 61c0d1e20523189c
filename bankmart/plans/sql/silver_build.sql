SELECT
    'customer_products' AS table_name,
    count(*) AS bronze_rows,
    count(DISTINCT (customer_id, product_id)) AS deduplicated_rows,
    (SELECT count(*) FROM {{silver_customer_products}}) AS silver_rows
FROM customer_products
UNION ALL
SELECT 'campaigns', count(*), count(DISTINCT [campaign_id]), (SELECT count(*) FROM {{silver_campaigns}})
FROM campaigns
UNION ALL
SELECT
    'campaign_interactions', count(*), count(DISTINCT (customer_id, campaign_id)),
    (SELECT count(*) FROM {{silver_campaign_interactions}})
FROM campaign_interactions
