WITH gappy AS (FROM $x), usual AS (
    SELECT campaign_id, first(promotion_type ORDER BY n DESC, promotion_type) AS usual_type
    FROM (SELECT campaign_id, promotion_type, count(promotion_type) AS n FROM gappy GROUP BY ALL)
    GROUP BY campaign_id
)
SELECT
    customer_id, campaign_id, coalesce(promotion_type, usual_type) AS promotion_type,
    sent_date, click_status, click_date
FROM gappy JOIN usual USING (campaign_id)
