WITH messages AS (
    SELECT customer_id, campaign_id, sent_date AS due_on, true AS is_sent FROM {{tidy_contacts}}
    UNION
    SELECT {{tidy_customer_id(h.customer_id)}}, {{tidy_code(h.campaign_id)}}, {{tidy_time(h.planned_date)}}::DATE, false
    FROM campaign_holdouts AS h
), outcomes AS (
    SELECT campaign_id, is_sent, bool_or(acquisition_date - due_on BETWEEN 0 AND 30) AS is_followed
    FROM messages LEFT JOIN {{clean_holdings}} USING (customer_id)
    WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL AND due_on <= DATE '2025-02-28'
    GROUP BY customer_id, campaign_id, due_on, is_sent
)
SELECT
    campaign_id,
    count(*) FILTER (is_sent) AS sent,
    count(*) FILTER (is_sent AND is_followed) AS sent_followed,
    count(*) FILTER (NOT is_sent) AS withheld,
    count(*) FILTER (NOT is_sent AND is_followed) AS withheld_followed,
    sent_followed / nullif(sent, 0) - withheld_followed / nullif(withheld, 0) AS lift,
    sqrt(
        sent_followed * (sent - sent_followed) / pow(nullif(sent, 0), 3)
        + withheld_followed * (withheld - withheld_followed) / pow(nullif(withheld, 0), 3)
    ) AS standard_error
FROM outcomes
GROUP BY campaign_id
