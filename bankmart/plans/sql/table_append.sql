SELECT
    customer_id, product_id, strftime(acquisition_date, '%Y%m%d')::INTEGER AS acquisition_date_key,
    total_account_balance::DECIMAL(18, 2) AS balance, update_id
FROM (FROM {{tidy_holdings}} UNION ALL BY NAME FROM {{tidy_holding_updates}})
