-- Every line but the headers, with its field values; those are null for a broken line.
SELECT
    *,
    CASE
        WHEN line_text <> '' AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*)?)+')
        THEN [
            nullif(nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), ''), 'NULL')
            FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ]
    END AS cells
FROM landing_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY feed, file_name)
