SELECT
    c.campaign_id,
    listed.campaign_id IS NOT NULL AS campaign_known,
    count(*) AS row_count,
    count(*) - count(c.customer_id) AS missing_customer,
    count(c.customer_id) - count(holder.customer_id) AS unknown_customer,
    count(*) FILTER (click_date < sent_date) AS click_before_sent,
    count(*) FILTER (click_status = 'yes' AND click_date IS NULL) AS undated_click,
    count(*) FILTER (sent_date < launch_date) AS sent_before_launch
FROM {{tidy_contacts}} AS c
LEFT JOIN {{clean_campaigns}} AS listed ON listed.campaign_id = c.campaign_id
LEFT JOIN (SELECT DISTINCT customer_id FROM {{tidy_holdings}}) AS holder ON holder.customer_id = c.customer_id
GROUP BY ALL
