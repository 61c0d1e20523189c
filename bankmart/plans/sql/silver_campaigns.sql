SELECT
    campaign_id,
    trim(winner.campaign_name, ' ') AS name,
    coalesce(new_launch_date, {{auto_date(winner.launch_date)}}) AS launch_date,
    coalesce(new_budget, {{whole_amount(winner.budget)}}) AS budget,
    coalesce(new_channel, lower(trim(winner.channel, ' '))) AS channel,
    lower(trim(winner.status, ' ')) AS status
FROM (
    SELECT campaign_id, first(r ORDER BY launch_date DESC NULLS FIRST, r) AS winner
    FROM campaigns AS r
    GROUP BY campaign_id
)
LEFT JOIN {{campaign_patches}} USING (campaign_id)
