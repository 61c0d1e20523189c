WITH touches AS (
    SELECT
        customer_id, product_id, campaign_id,
        min(click_date) AS first_click, max(click_date) AS last_click,
        0.5 ** (min(acquisition_date - click_date) / 7) AS weight
    FROM {{clean_holdings}} JOIN {{tidy_contacts}} USING (customer_id)
    WHERE click_status = 'yes' AND campaign_id IS NOT NULL
        AND click_date BETWEEN acquisition_date - 30 AND acquisition_date
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        (rank() OVER (sale ORDER BY first_click) = 1)::INTEGER AS opens,
        (rank() OVER (sale ORDER BY last_click DESC) = 1)::INTEGER AS closes
    FROM touches
    WINDOW sale AS (PARTITION BY customer_id, product_id)
), sales AS (
    SELECT
        customer_id, product_id,
        sum(opens) AS openers, sum(closes) AS closers, count(*) AS helpers, sum(weight) AS weights
    FROM ranked
    GROUP BY ALL
)
SELECT
    campaign_id, count(*) AS assisted,
    sum(opens / openers) AS first_click_credit, sum(closes / closers) AS last_click_credit,
    sum(1 / helpers) AS even_credit, sum(weight / weights) AS decayed_credit
FROM ranked JOIN sales USING (customer_id, product_id)
GROUP BY campaign_id
