WITH calendar AS {{dim_calendar}}
SELECT
    campaign_id,
    customer_id,
    (SELECT date_key::INTEGER FROM calendar WHERE full_date = sent_date) AS sent_date_key,
    (SELECT date_key::INTEGER FROM calendar WHERE full_date = click_date) AS click_date_key,
    {{title_case(promotion_type)}} AS promotion_type,
    {{title_case(click_status)}} AS click_status
FROM {{silver_campaign_interactions}}
