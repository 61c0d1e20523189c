WITH items AS (
    SELECT DISTINCT campaign_id, budget, {{tidy_name(item)}} AS channel
    FROM (SELECT campaign_id, budget, unnest(string_split(channel, ',')) AS item FROM {{clean_campaigns}})
), plans AS (
    SELECT campaign_id, channel, budget::DOUBLE / count(*) OVER (PARTITION BY campaign_id) AS share
    FROM items
    WHERE channel IS NOT NULL
), planned AS (
    SELECT channel, count(*) AS campaigns, sum(share) AS budget FROM plans GROUP BY channel
), actual AS (
    SELECT
        promotion_type AS channel, count(*) AS sent,
        count(*) FILTER (click_status = 'yes') AS clicks,
        count(*) FILTER (plans.channel IS NULL) AS unplanned
    FROM {{clean_contacts}} AS c
    LEFT JOIN plans ON plans.campaign_id = c.campaign_id AND plans.channel = promotion_type
    WHERE promotion_type IS NOT NULL
    GROUP BY promotion_type
)
SELECT
    channel, coalesce(campaigns, 0) AS planned_campaigns, coalesce(budget, 0) AS planned_budget,
    coalesce(sent, 0) AS contacts, coalesce(clicks, 0) AS clicked,
    coalesce(unplanned, 0) AS unplanned_contacts
FROM planned FULL JOIN actual USING (channel)
