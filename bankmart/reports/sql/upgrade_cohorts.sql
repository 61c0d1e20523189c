WITH savers AS (
    SELECT
        *,
        date_trunc('month', basic_date)::DATE AS cohort_month,
        date_diff('month', basic_date, premium_date)::INTEGER AS months_after,
        count(*) OVER (PARTITION BY date_trunc('month', basic_date)) AS cohort_size
    FROM {{first_saver_dates}}
)
SELECT
    cohort_month, months_after, cohort_size, count(*) AS upgrades,
    sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY months_after) / cohort_size AS cumulative_share
FROM savers
WHERE premium_date > basic_date
GROUP BY cohort_month, months_after, cohort_size
