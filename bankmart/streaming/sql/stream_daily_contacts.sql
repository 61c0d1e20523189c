SELECT
    sent_date, promotion_type, count(DISTINCT update_id) AS records,
    count(DISTINCT update_id) FILTER (click_status = 'yes') AS click_records
FROM {{tidy_contact_updates}}
WHERE sent_date IS NOT NULL
GROUP BY ALL
