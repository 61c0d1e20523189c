-- The tidy values of contact rows, beside the raw row.
SELECT
    r AS raw,
    {{tidy_customer_id(r.customer_id)}} AS customer_id,
    {{tidy_code(r.campaign_id)}} AS campaign_id,
    {{tidy_label(r.promotion_type)}} AS promotion_type,
    {{tidy_time(r.sent_date)}} AS sent_time,
    sent_time::DATE AS sent_date,
    {{tidy_label(r.click_status)}} AS click_status,
    {{tidy_time(r.click_date)}} AS click_time,
    click_time::DATE AS click_date
FROM $x AS r
