-- The product catalogue: code, product type and product name.
FROM (VALUES
    ('P001', 'term deposit', 'saver premium'),
    ('P002', 'savings account', 'saver basic'),
    ('P003', 'term credit card', 'rewards plus'),
    ('P004', 'term home loan', 'variable home loan'),
    ('P005', 'term premium account', 'membership premium')
) AS products (product_id, product_type, product_name)
