SELECT
    id AS campaign_id,
    {{tidy_name(winner.campaign_name)}} AS campaign_name,
    coalesce({{tidy_time(winner.launch_date)}}::DATE, new_launch_date) AS launch_date,
    coalesce({{tidy_amount(winner.budget)}}, new_budget) AS budget,
    coalesce({{tidy_label(winner.channel)}}, new_channel) AS channel,
    {{tidy_label(winner.status)}} AS status
FROM (
    SELECT
        {{tidy_code(campaign_id)}} AS id,
        first(r ORDER BY {{tidy_time(launch_date)}} DESC NULLS LAST, r) AS winner
    FROM campaigns AS r
    GROUP BY id
)
LEFT JOIN {{campaign_patches}} ON campaign_id = id
WHERE id IS NOT NULL
