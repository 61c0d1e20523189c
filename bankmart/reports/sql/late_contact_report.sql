SELECT
    delivered_at::DATE AS delivery_date,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS records,
    count(DISTINCT update_id) FILTER (delay IS NULL) AS undated,
    count(DISTINCT update_id) FILTER (delay >= 2) AS late_records,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, delivered_at::DATE - greatest(sent_date, click_date) AS delay FROM {{tidy_contact_updates}})
GROUP BY ALL
