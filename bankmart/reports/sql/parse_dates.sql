SELECT
    raw_text,
    count(*) AS cell_count,
    {{listed_date(raw_text)}} AS listed_date,
    {{auto_date(raw_text)}} AS auto_date,
    {{tidy_time(raw_text)}}::DATE AS tidy_date
FROM (
    SELECT unnest([acquisition_date, dob, join_date]) AS raw_text FROM customer_products
    UNION ALL
    SELECT unnest([sent_date, click_date]) FROM campaign_interactions
)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
