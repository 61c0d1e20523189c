SELECT * FROM {{customer_profiles}} WHERE customer_id IN {{upgraded_customers}}
