WITH messages AS (
    SELECT
        customer_id, campaign_id, sent_date, min(sent_time) AS sent_at,
        min(if(click_time > sent_time, click_time, sent_time)) FILTER (click_status = 'yes') AS clicked_at
    FROM {{tidy_contacts}}
    WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND sent_date IS NOT NULL
    GROUP BY customer_id, campaign_id, sent_date
)
SELECT
    message_no,
    count(*) AS messages,
    count(*) FILTER (sent_at > won_at) AS needless,
    count(clicked_at) FILTER (click_no = 1) AS first_clicks,
    first_clicks / nullif(count(*) - needless, 0) AS first_click_rate
FROM (
    SELECT
        sent_at,
        clicked_at,
        (rank() OVER (PARTITION BY customer_id, campaign_id ORDER BY sent_date))::INTEGER AS message_no,
        rank() OVER (PARTITION BY customer_id, campaign_id ORDER BY clicked_at NULLS LAST, sent_date) AS click_no,
        min(clicked_at) OVER (PARTITION BY customer_id, campaign_id) AS won_at
    FROM messages
)
GROUP BY message_no
