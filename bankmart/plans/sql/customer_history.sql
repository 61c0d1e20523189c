WITH states AS (
    SELECT
        customer_id, delivered_at, update_id,
        [
            last_value(city IGNORE NULLS) OVER so_far,
            last_value(preferred_channel IGNORE NULLS) OVER so_far,
            last_value(marital_status IGNORE NULLS) OVER so_far
        ] AS state
    FROM (SELECT DISTINCT * FROM {{tidy_holding_updates}} WHERE customer_id IS NOT NULL)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY delivered_at, update_id)
), versions AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY customer_id ORDER BY delivered_at, update_id
    )
)
SELECT
    customer_id,
    (row_number() OVER in_order)::INTEGER AS version_no,
    state[1] AS city, state[2] AS preferred_channel, state[3] AS marital_status,
    delivered_at AS valid_from,
    lead(delivered_at) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY delivered_at, update_id)
