SELECT *, (premium_date - basic_date)::INTEGER AS days_to_upgrade
FROM {{first_saver_dates}}
WHERE premium_date > basic_date
