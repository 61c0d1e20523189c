SELECT customer_id, campaign_id, promotion_type, sent_date, click_status, click_date, update_id
FROM {{tidy_contact_updates}}
WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, campaign_id
    ORDER BY sent_time DESC NULLS LAST, delivered_at DESC, update_id DESC
) = 1
