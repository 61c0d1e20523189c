SELECT
    file_name,
    line_no,
    CASE
        WHEN line_text = '' THEN 'empty'
        WHEN cells IS NULL THEN 'bad_quote'
        WHEN len(cells) < width THEN 'short'
        ELSE 'long'
    END AS problem,
    len(cells)::INTEGER AS field_count,
    line_text
FROM {{data_lines}}
JOIN (SELECT table_name AS feed, count(*) AS width FROM {{feed_columns}} GROUP BY ALL) USING (feed)
WHERE len(cells) IS DISTINCT FROM width
