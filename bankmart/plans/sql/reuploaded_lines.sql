WITH files AS {{landing_manifest}}, lines AS (
    SELECT
        feed, file_name,
        first_value(file_name) OVER (
            PARTITION BY feed, line_text ORDER BY files.uploaded_at, file_name
        ) AS first_file
    FROM {{data_lines}} JOIN files USING (feed, file_name)
)
SELECT
    feed, file_name, count(first_file) AS data_lines,
    count(*) FILTER (first_file <> file_name) AS reuploaded_lines
FROM files LEFT JOIN lines USING (feed, file_name)
GROUP BY feed, file_name
