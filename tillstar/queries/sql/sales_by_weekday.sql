SELECT isodow(sale_date)::INTEGER AS iso_weekday, dayname(sale_date) AS day_name,
    isodow(sale_date) <= 5 AS is_working_day, count(*) AS lines, sum(net) AS net,
    count(DISTINCT sale_date) AS trading_days,
    sum(net)::DOUBLE / count(DISTINCT sale_date) AS net_per_day
FROM star_sales GROUP BY ALL
