WITH remaining AS (
    SELECT 1 AS step_no, * FROM {{deduplicated_holdings}}
    UNION ALL BY NAME SELECT 2 AS step_no, * FROM {{converted_holdings}}
    UNION ALL BY NAME SELECT 3 AS step_no, * FROM {{holdings_with_products}}
    UNION ALL BY NAME SELECT 4 AS step_no, * FROM {{identified_holdings}}
    UNION ALL BY NAME SELECT 5 AS step_no, * FROM {{filled_holdings}}
    UNION ALL BY NAME SELECT unnest([6, 7]) AS step_no, * FROM {{silver_customer_products}}
)
SELECT
    step_no,
    step,
    count(remaining.step_no) AS row_count,
    row_count - count(customer_id) AS missing_ids,
    5 * row_count
        - count({{without_junk(trim(customer_name, ' '))}})
        - count({{without_junk(trim(preferred_channel, ' '))}})
        - count({{without_junk(trim(city, ' '))}})
        - count({{without_junk(trim(gender, ' '))}})
        - count({{without_junk(trim(marital_status, ' '))}}) AS profile_gaps
FROM (VALUES
    (1, 'deduplicate'), (2, 'convert'), (3, 'check_products'), (4, 'identify_customers'),
    (5, 'fill_profiles'), (6, 'check_amounts'), (7, 'label_products')
) AS steps (step_no, step)
LEFT JOIN remaining USING (step_no)
GROUP BY step_no, step
