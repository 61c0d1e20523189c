SELECT full_date, city FROM {{acquisition_details}} WHERE product_type = 'Term Credit Card'
