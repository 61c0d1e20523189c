SELECT
    h.customer_id, product_id, acquisition_date, campaign_id,
    (acquisition_date - click_date)::INTEGER AS days_since_click
FROM {{clean_holdings}} AS h
LEFT JOIN (FROM {{tidy_contacts}} WHERE click_status = 'yes' AND campaign_id IS NOT NULL) AS c
    ON c.customer_id = h.customer_id AND click_date BETWEEN acquisition_date - 30 AND acquisition_date
QUALIFY row_number() OVER (
    PARTITION BY h.customer_id, product_id ORDER BY click_time DESC, campaign_id
) = 1
