SELECT
    campaign_id,
    (row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, promotion_type))::INTEGER
        AS frequency_rank,
    promotion_type,
    count(*) AS row_count
FROM {{tidy_contacts}}
WHERE campaign_id IS NOT NULL AND promotion_type IS NOT NULL
GROUP BY promotion_type, ROLLUP (campaign_id)
QUALIFY frequency_rank <= 3
