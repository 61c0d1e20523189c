SELECT
    campaign_id, len(delays) AS click_count, list_avg(delays) AS mean_days,
    delays[(len(delays) + 1) // 2] AS median_days, delays[(9 * len(delays) + 9) // 10] AS p90_days
FROM (
    SELECT campaign_id, list_sort(list((click_date - sent_date)::INTEGER)) AS delays
    FROM (
        SELECT DISTINCT customer_id, campaign_id, sent_date, click_date
        FROM {{tidy_contacts}}
        WHERE click_status = 'yes'
    )
    WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND click_date >= sent_date
    GROUP BY campaign_id
)
