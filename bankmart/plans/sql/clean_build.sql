SELECT 'holdings' AS table_name, count(*) AS row_count FROM {{clean_holdings}}
UNION ALL SELECT 'contacts', count(*) FROM {{clean_contacts}}
UNION ALL SELECT 'campaigns', count(*) FROM {{clean_campaigns}}
UNION ALL SELECT 'customers', count(*) FROM {{clean_customers}}
UNION ALL SELECT 'calendar', count(*) FROM {{clean_calendar}}
