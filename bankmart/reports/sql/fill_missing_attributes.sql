WITH from_siblings AS (
    SELECT
        customer_id,
        product_id,
        coalesce(t.customer_name, min(t.customer_name) FILTER (is_known) OVER same) AS customer_name,
        coalesce(t.preferred_channel, min(t.preferred_channel) FILTER (is_known) OVER same) AS preferred_channel,
        coalesce(t.city, min(t.city) FILTER (is_known) OVER same) AS city,
        coalesce(t.gender, min(t.gender) FILTER (is_known) OVER same) AS gender,
        coalesce(t.marital_status, min(t.marital_status) FILTER (is_known) OVER same) AS marital_status,
        list_count([t.customer_name, t.preferred_channel, t.city, t.gender, t.marital_status]) AS given
    FROM (SELECT *, customer_id IS NOT NULL AS is_known FROM {{tidy_holdings}}) AS t
    WINDOW same AS (PARTITION BY customer_id)
)
SELECT
    * EXCLUDE (given),
    (list_count([customer_name, preferred_channel, city, gender, marital_status]) - given)::INTEGER
        AS filled_cells
FROM (
    SELECT * REPLACE (
        coalesce(preferred_channel, {{commonest_channel(FROM from_siblings)}}) AS preferred_channel
    )
    FROM from_siblings
)
