-- For the later state, the enlarged feeds take the names of the raw tables.
WITH more_holdings AS (
    FROM customer_products
    UNION ALL SELECT * EXCLUDE (update_id, delivered_at) FROM (SELECT DISTINCT * FROM holding_updates)
), more_contacts AS (
    FROM campaign_interactions
    UNION ALL SELECT * EXCLUDE (update_id, delivered_at) FROM (SELECT DISTINCT * FROM contact_updates)
), later AS (
    WITH customer_products AS (FROM more_holdings), campaign_interactions AS (FROM more_contacts)
    FROM {{warehouse_rows}}
), copies AS (
    SELECT layer, table_name, count(*) FILTER (NOT is_later) AS had, count(*) FILTER (is_later) AS has
    FROM (SELECT *, false AS is_later FROM {{warehouse_rows}} UNION ALL SELECT *, true FROM later)
    GROUP BY layer, table_name, whole_row
    UNION ALL SELECT DISTINCT 'silver', table_name, 0, 0 FROM {{feed_columns}}
    UNION ALL SELECT 'gold', unnest([
        'dim_calendar', 'dim_campaign', 'dim_product', 'dim_customer',
        'fact_campaign_interaction', 'fact_product_acquisition'
    ]), 0, 0
)
SELECT
    layer,
    table_name,
    sum(had)::BIGINT AS rows_before,
    sum(has)::BIGINT AS rows_after,
    sum(greatest(has - had, 0))::BIGINT AS rows_added,
    sum(greatest(had - has, 0))::BIGINT AS rows_removed
FROM copies
GROUP BY layer, table_name
