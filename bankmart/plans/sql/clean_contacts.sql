WITH latest AS (
    FROM {{tidy_contacts}}
    WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, campaign_id ORDER BY sent_time DESC NULLS LAST, raw
    ) = 1
)
FROM {{with_promotion_types_filled(FROM latest)}}
