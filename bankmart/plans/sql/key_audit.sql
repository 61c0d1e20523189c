WITH primary_keys AS (
    SELECT 'silver_campaigns' AS table_name, 'campaign_id' AS column_name, list(campaign_id) AS ids
    FROM {{silver_campaigns}}
    UNION ALL SELECT 'dim_campaign', 'campaign_id', list(campaign_id) FROM {{dim_campaign}}
    UNION ALL SELECT 'dim_calendar', 'date_key', list(date_key) FROM {{dim_calendar}}
    UNION ALL SELECT 'dim_product', 'product_id', list(product_id) FROM {{dim_product}}
    UNION ALL SELECT 'dim_customer', 'customer_id', list(customer_id) FROM {{dim_customer}}
), contacts AS {{silver_campaign_interactions}},
acquisitions AS {{fact_product_acquisition}},
links AS (
    SELECT 'fact_campaign_interaction' AS table_name, 'campaign_id' AS column_name, list(campaign_id) AS ids
    FROM contacts
    UNION ALL SELECT 'fact_campaign_interaction', 'customer_id', list(customer_id) FROM contacts
    UNION ALL SELECT 'fact_product_acquisition', 'product_id', list(product_id) FROM acquisitions
    UNION ALL SELECT 'fact_product_acquisition', 'customer_id', list(customer_id) FROM acquisitions
), orphans AS (
    SELECT table_name, column_name, count(id) AS violations
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM links)
    ANTI JOIN (SELECT column_name, unnest(ids) AS id FROM primary_keys) USING (column_name, id)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(len(ids), 0) AS row_count,
    coalesce(len(ids) - list_count(ids), 0) AS null_rows,
    coalesce(violations, 0) AS violations
FROM (
    SELECT *, list_count(ids) - len(list_distinct(ids)) AS violations FROM primary_keys
    UNION ALL
    SELECT * FROM links LEFT JOIN orphans USING (table_name, column_name)
)
