SELECT 'card_acquisitions' AS tile, count(*) AS row_count FROM {{card_acquisitions}}
UNION ALL SELECT 'card_acquisition_count', 2
UNION ALL SELECT 'card_holder_profile', count(*) FROM {{card_holder_profile}}
UNION ALL SELECT 'click_status_by_customer', count(*) FROM {{click_status_by_customer}}
UNION ALL SELECT 'click_through_ratio', count(*) FROM {{click_through_ratio}}
UNION ALL SELECT 'clicker_profile', count(*) FROM {{clicker_profile}}
UNION ALL SELECT 'product_acquisitions', count(*) FROM {{product_acquisitions}}
UNION ALL SELECT 'upgraded_customers', count(*) FROM {{upgraded_customers}}
UNION ALL SELECT 'upgraded_profile', count(*) FROM {{upgraded_profile}}
