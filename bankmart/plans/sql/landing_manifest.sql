SELECT
    feed, file_name, max(uploaded_at) AS uploaded_at, count(*) AS line_count,
    sum(strlen(line_text) + 2)::BIGINT AS size_bytes
FROM landing_lines
GROUP BY feed, file_name
