SELECT
    cells[1] AS product_id, cells[2] AS product_type, cells[3] AS product_name,
    cells[4] AS acquisition_date, cells[5] AS customer_id, cells[6] AS customer_name,
    cells[7] AS total_account_balance, cells[8] AS total_liabilities, cells[9] AS preferred_channel,
    cells[10] AS dob, cells[11] AS city, cells[12] AS gender, cells[13] AS income,
    cells[14] AS join_date, cells[15] AS marital_status
FROM {{data_lines}}
WHERE feed = 'customer_products' AND cells IS NOT NULL
