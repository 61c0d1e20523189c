WITH filled AS (
    SELECT 'customer_products' AS table_name, *
    FROM (SELECT count(COLUMNS(*)) FROM customer_products) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaigns', *
    FROM (SELECT count(COLUMNS(*)) FROM campaigns) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaign_interactions', *
    FROM (SELECT count(COLUMNS(*)) FROM campaign_interactions) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal, 'string' AS data_type, row_count, row_count - n AS null_count
FROM {{feed_columns}}
JOIN filled USING (table_name, column_name)
JOIN {{load_row_counts}} USING (table_name)
