WITH grid AS (
    SELECT store_code,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM star_sales GROUP BY store_code
),
daily AS (
    SELECT store_code, sale_date, count(net) AS lines, coalesce(sum(net), 0) AS net
    FROM grid LEFT JOIN star_sales USING (store_code, sale_date) GROUP BY ALL
)
SELECT *, sum(net) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS net_7d,
    sum(net) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS net_28d
FROM daily
WINDOW by_day AS (PARTITION BY store_code ORDER BY sale_date)
