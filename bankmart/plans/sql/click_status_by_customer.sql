SELECT customer_id, click_status
FROM {{contact_responses}}
LEFT JOIN (SELECT upper(customer_id) AS customer_id FROM {{dim_customer}}) USING (customer_id)
