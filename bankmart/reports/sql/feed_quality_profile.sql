WITH cells AS (
    SELECT 'customer_products' AS table_name, *
    FROM customer_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaigns', * FROM campaigns UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaign_interactions', *
    FROM campaign_interactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), readings AS (
    SELECT *, cell IS NULL AS is_null, {{tidy_name(cell)}} IS NULL AS is_blank, CASE
        WHEN column_name = 'customer_id' THEN {{tidy_customer_id(cell)}}
        WHEN column_name IN ('product_id', 'campaign_id') THEN {{tidy_code(cell)}}
        WHEN column_name IN ('customer_name', 'campaign_name') THEN {{tidy_name(cell)}}
        WHEN column_name = 'gender' THEN {{tidy_gender(cell)}}
        WHEN column_name = 'dob' OR column_name LIKE '%date' THEN {{tidy_time(cell)}}::DATE::VARCHAR
        WHEN column_name IN ('total_account_balance', 'total_liabilities', 'income', 'budget')
            THEN {{tidy_amount(cell)}}::VARCHAR
        ELSE {{tidy_label(cell)}}
    END AS reading
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_null) AS null_cells,
    count(reading) AS usable_cells,
    count(cell) FILTER (reading IS NULL AND is_blank) AS junk_cells,
    count(cell) FILTER (reading IS NULL AND NOT is_blank) AS unreadable_cells,
    count(DISTINCT reading) AS distinct_values
FROM {{feed_columns}} LEFT JOIN readings USING (table_name, column_name)
GROUP BY ALL
