SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal
FROM (VALUES
    ('customer_products', [
        'product_id', 'product_type', 'product_name', 'acquisition_date', 'customer_id',
        'customer_name', 'total_account_balance', 'total_liabilities', 'preferred_channel', 'dob',
        'city', 'gender', 'income', 'join_date', 'marital_status'
    ]),
    ('campaigns', ['campaign_id', 'campaign_name', 'launch_date', 'budget', 'channel', 'status']),
    ('campaign_interactions', [
        'customer_id', 'campaign_id', 'promotion_type', 'sent_date', 'click_status', 'click_date'
    ])
) AS feeds (table_name, names)
