WITH messages AS (
    SELECT customer_id, campaign_id, sent_date, bool_or(click_status = 'yes') AS is_clicked
    FROM {{tidy_contacts}}
    WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND sent_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    prior_contacts, count(*) AS contacts, count(*) FILTER (is_clicked) AS clicked,
    clicked / contacts AS click_rate
FROM (
    SELECT is_clicked, (
        SELECT count(*) FROM messages AS earlier
        WHERE earlier.customer_id = m.customer_id AND m.sent_date - earlier.sent_date BETWEEN 1 AND 30
    ) AS prior_contacts
    FROM messages AS m
)
GROUP BY prior_contacts
