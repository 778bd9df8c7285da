WITH days AS (
    SELECT d::DATE AS d
    FROM (
        SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d
        UNION
        SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) FROM valid_sales
    )
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_date, year(d)::INTEGER AS year_no,
    month(d)::INTEGER AS month_no, day(d)::INTEGER AS day_no, monthname(d) AS month_name,
    monthname(d)[:3] AS month_short, strftime(d, '%Y-%m') AS year_month,
    isoyear(d)::INTEGER AS iso_year, week(d)::INTEGER AS iso_week, isodow(d)::INTEGER AS iso_weekday,
    strftime(d, '%W')::INTEGER + (isodow(date_trunc('year', d)) <> 1)::INTEGER AS legacy_week,
    [7, 1, 2, 3, 4, 5, 6][isodow(d)] AS legacy_weekday, dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_working_day, quarter(d)::INTEGER AS quarter_no,
    'Q' || quarter(d) AS quarter_name, if(month(d) <= 6, 1, 2) AS semester_no, false AS is_holiday,
    year(d) NOT BETWEEN 2020 AND 2030 AS added
FROM days
