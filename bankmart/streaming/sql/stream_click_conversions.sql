SELECT
    customer_id, campaign_id, click_date, product_id, acquisition_date,
    (acquisition_date - click_date)::INTEGER AS days_to_acquire
FROM (
    SELECT DISTINCT customer_id, campaign_id, click_date
    FROM {{tidy_contact_updates}}
    WHERE click_status = 'yes' AND campaign_id IS NOT NULL
)
JOIN (
    SELECT DISTINCT customer_id, product_id, acquisition_date
    FROM {{tidy_holding_updates}}
    WHERE product_id IS NOT NULL
) USING (customer_id)
WHERE acquisition_date - click_date BETWEEN 0 AND 30
