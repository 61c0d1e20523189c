-- Every day from the earliest birth date of some holdings to a year after the reporting date.
SELECT
    strftime(full_date, '%Y%m%d') AS date_key,
    full_date,
    (isodow(full_date) % 7)::INTEGER AS day_of_week,
    week(full_date)::INTEGER AS week_of_year,
    month(full_date)::INTEGER AS date_month,
    year(full_date)::INTEGER AS date_year,
    isodow(full_date) >= 6 AS is_weekend,
    monthname(full_date) AS month_name,
    dayname(full_date) AS day_name
FROM (
    SELECT unnest(generate_series(min(date_of_birth), DATE '2026-02-28', INTERVAL 1 DAY))::DATE
    FROM $x
) AS spine (full_date)
