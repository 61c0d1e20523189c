SELECT
    file_name, cells[1] AS customer_id, cells[2] AS campaign_id, cells[3] AS promotion_type,
    cells[4] AS sent_date, cells[5] AS click_status, cells[6] AS click_date
FROM {{data_lines}}
WHERE feed = 'campaign_interactions' AND cells IS NOT NULL
