-- Pairs every contacted customer with every comparable one, which the Spark job avoids.
WITH customers AS (
    SELECT customer_id, [
        (age >= 30)::INTEGER + (age >= 45)::INTEGER + (age >= 60)::INTEGER,
        (income >= 50000)::INTEGER + (income >= 75000)::INTEGER + (income >= 100000)::INTEGER,
        (tenure >= 2)::INTEGER + (tenure >= 6)::INTEGER
    ]::VARCHAR AS stratum
    FROM {{clean_customers}}
), acquisitions AS (
    SELECT customer_id, product_id, acquisition_date
    FROM {{clean_holdings}}
    WHERE acquisition_date <= DATE '2025-02-28'
), audience AS (
    SELECT campaign_id, customer_id, stratum, min(sent_date) AS first_sent
    FROM {{tidy_contacts}} JOIN customers USING (customer_id)
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), controls AS (
    SELECT campaign_id, stratum, customer_id, count(*) OVER (PARTITION BY campaign_id, stratum) AS n
    FROM (SELECT DISTINCT campaign_id, stratum FROM audience)
    JOIN customers USING (stratum)
    ANTI JOIN audience USING (campaign_id, customer_id)
), matched AS (
    FROM audience SEMI JOIN controls USING (campaign_id, stratum) WHERE first_sent <= DATE '2025-02-28'
), seen AS (
    SELECT
        campaign_id, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (acquisition_date - first_sent BETWEEN 0 AND 30) AS followed
    FROM matched LEFT JOIN acquisitions USING (customer_id)
    GROUP BY campaign_id
), baseline AS (
    SELECT campaign_id, sum(weight) AS anyway, sum(weight * weight) AS variance
    FROM (
        SELECT campaign_id, sum(1 / n) AS weight
        FROM (FROM controls JOIN acquisitions USING (customer_id)) AS c
        JOIN matched USING (campaign_id, stratum)
        WHERE acquisition_date - first_sent BETWEEN 0 AND 30
        GROUP BY campaign_id, c.customer_id, product_id
    )
    GROUP BY campaign_id
)
SELECT
    campaign_id,
    campaign_name,
    budget,
    contacted,
    coalesce(customers, 0) AS matched,
    coalesce(followed, 0) AS observed,
    coalesce(anyway, 0) AS expected,
    observed - expected AS uplift,
    sqrt(observed + coalesce(variance, 0)) AS standard_error,
    CASE WHEN uplift >= 1 THEN budget / uplift END AS cost_per_extra_acquisition
FROM (SELECT campaign_id, count(*) AS contacted FROM audience GROUP BY campaign_id)
LEFT JOIN seen USING (campaign_id)
LEFT JOIN baseline USING (campaign_id)
LEFT JOIN {{clean_campaigns}} USING (campaign_id)
