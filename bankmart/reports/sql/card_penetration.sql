SELECT
    city, age_band, count(*) AS customers,
    count(*) FILTER (has_card) AS card_holders,
    count(*) FILTER (NOT has_card AND NOT was_offered) AS untapped,
    avg(has_card::INTEGER) AS penetration
FROM (
    SELECT
        coalesce(city, 'unknown') AS city,
        CASE
            WHEN age >= 60 THEN '60 and over' WHEN age >= 45 THEN '45 to 59'
            WHEN age >= 30 THEN '30 to 44' WHEN age < 30 THEN 'under 30' ELSE 'unknown'
        END AS age_band,
        customer_id IN (SELECT customer_id FROM {{clean_holdings}} WHERE product_id = 'P003')
            AS has_card,
        customer_id IN (SELECT customer_id FROM {{clean_contacts}} WHERE campaign_id = 'CC2025')
            AS was_offered
    FROM {{clean_customers}}
)
GROUP BY CUBE (city, age_band)
HAVING count(*) > 0
