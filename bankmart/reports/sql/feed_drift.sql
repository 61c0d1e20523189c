WITH cells AS (
    SELECT 'customer_products' AS table_name, column_name, cell, update_id
    FROM (FROM {{tidy_holdings}} UNION ALL BY NAME SELECT DISTINCT * FROM {{tidy_holding_updates}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, preferred_channel, city, marital_status))
    UNION ALL
    SELECT 'campaign_interactions', column_name, cell, update_id
    FROM (FROM {{tidy_contacts}} UNION ALL BY NAME SELECT DISTINCT * FROM {{tidy_contact_updates}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (promotion_type, click_status))
), counts AS (
    SELECT
        table_name, column_name,
        count(*) - count(update_id) AS earlier,
        count(update_id) AS later,
        (sum(count(*) - count(update_id)) OVER whole)::BIGINT AS extract_rows,
        (sum(count(update_id)) OVER whole)::BIGINT AS delivered_rows
    FROM cells
    GROUP BY table_name, column_name, cell
    WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT
    table_name, column_name, extract_rows, delivered_rows,
    sum(abs(later / nullif(delivered_rows, 0) - earlier / nullif(extract_rows, 0))) / 2 AS drift,
    count(*) FILTER (earlier = 0) AS new_values
FROM counts
GROUP BY ALL
