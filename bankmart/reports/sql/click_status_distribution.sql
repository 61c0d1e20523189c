SELECT
    click_status, count(*) AS contacts, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER () AS share
FROM {{clean_contacts}}
GROUP BY click_status
