SELECT * REPLACE (
    coalesce(customer_id, min(customer_id) FILTER (
        customer_name IS NOT NULL AND date_of_birth IS NOT NULL
    ) OVER (PARTITION BY upper(customer_name), date_of_birth)) AS customer_id
)
FROM $x
