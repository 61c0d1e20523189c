SELECT
    campaign_id,
    campaign_name,
    ((2000 * nullif(clicks, 0) + contacts) // (2 * contacts) * 0.1)::DECIMAL(4, 1) AS click_through_ratio
FROM (
    SELECT campaign_id, count(*) AS contacts, count(*) FILTER (click_status = 'Yes') AS clicks
    FROM {{contact_responses}}
    GROUP BY campaign_id
)
LEFT JOIN {{dim_campaign}} USING (campaign_id)
