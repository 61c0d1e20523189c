SELECT
    campaign_id, name AS campaign_name, strftime(launch_date, '%Y%m%d')::INTEGER AS launch_date_key,
    budget::DECIMAL(18, 2) AS budget,
    {{title_case(channel)}} AS channel,
    {{title_case(status)}} AS status
FROM {{silver_campaigns}}
