SELECT
    table_name, column_name, ordinal, 'string' AS data_type,
    count(cells) AS row_count,
    count(cells) - count(cells[ordinal]) AS null_count
FROM {{feed_columns}}
LEFT JOIN {{data_lines}} ON feed = table_name
GROUP BY table_name, column_name, ordinal
