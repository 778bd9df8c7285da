WITH timed AS (
    SELECT warehouse_no, customer_province AS province, ship_date - sale_date AS dispatch_days,
        len(list_filter(generate_series(ship_date + 1, delivery_date, INTERVAL 1 DAY),
            lambda d: isodow(d) <= 5))::INTEGER AS working_days
    FROM star_deliveries WHERE delivery_date IS NOT NULL
)
SELECT warehouse_no, province, count(*) AS deliveries, avg(dispatch_days) AS mean_dispatch_days,
    list_sort(list(working_days))[(count(*) + 1) // 2] AS median_working_days,
    list_sort(list(working_days))[(9 * count(*) + 9) // 10] AS p90_working_days
FROM timed GROUP BY warehouse_no, province
