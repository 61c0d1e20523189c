WITH widths AS (
    SELECT table_name AS feed, count(*) AS width FROM {{feed_columns}} GROUP BY ALL
)
SELECT
    feed,
    file_name,
    CASE count(cells) WHEN count(line_no) THEN 'loaded' WHEN 0 THEN 'failed' ELSE 'partial' END AS status,
    count(line_no) AS data_lines,
    count(cells) AS loaded_rows,
    count(line_no) - count(cells) AS skipped_lines,
    count(*) FILTER (len(cells) < width) AS padded_lines,
    count(*) FILTER (len(cells) > width) AS cut_lines,
    min(line_no) FILTER (len(cells) IS DISTINCT FROM width) AS first_fault_line
FROM (SELECT DISTINCT feed, file_name FROM landing_lines)
JOIN widths USING (feed)
LEFT JOIN (
    SELECT feed, file_name, cells, 1 + row_number() OVER (PARTITION BY feed, file_name ORDER BY d.line_no) AS line_no
    FROM {{data_lines}} AS d
) USING (feed, file_name)
GROUP BY feed, file_name
