WITH typed AS (
    SELECT
        {{without_junk(trim(winner.customer_id, ' '))}} AS customer_id,
        {{without_junk(upper(trim(winner.campaign_id, ' ')))}} AS campaign_id,
        {{without_junk(lower(trim(winner.promotion_type, ' ')))}} AS promotion_type,
        {{auto_date(winner.sent_date)}} AS sent_date,
        {{without_junk(lower(trim(winner.click_status, ' ')))}} AS click_status,
        {{auto_date(winner.click_date)}} AS click_date
    FROM (
        SELECT first(r ORDER BY sent_date DESC NULLS FIRST, r) AS winner
        FROM campaign_interactions AS r
        GROUP BY customer_id, campaign_id
    )
)
FROM {{with_promotion_types_filled(FROM typed WHERE customer_id IS NOT NULL)}}
