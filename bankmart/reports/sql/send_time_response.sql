SELECT
    (isodow(sent_time) % 7)::INTEGER AS day_of_week,
    if(raw.sent_date LIKE '%:%', hour(sent_time), NULL)::INTEGER AS sent_hour,
    count(*) AS contacts,
    count(*) FILTER (click_status = 'yes') AS clicked,
    clicked / contacts AS click_rate
FROM {{tidy_contact_rows(SELECT DISTINCT * FROM campaign_interactions)}}
WHERE sent_time IS NOT NULL
GROUP BY day_of_week, sent_hour
