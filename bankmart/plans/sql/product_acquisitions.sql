SELECT full_date, city FROM {{acquisition_details}}
