SELECT
    cluster_id,
    count(DISTINCT customer_id) AS customer_ids,
    sum(total_account_balance)::DECIMAL(28, 2) AS total_assets,
    sum(total_liabilities)::DECIMAL(28, 2) AS total_liabilities,
    coalesce(
        NOT list_has_any(
            list(customer_id) FILTER (product_id = 'P002'),
            list(customer_id) FILTER (product_id = 'P001')
        ),
        false
    ) AS hidden_upgrade
FROM {{clean_holdings}} JOIN {{identity_clusters}} USING (customer_id)
GROUP BY cluster_id
HAVING customer_ids > 1
