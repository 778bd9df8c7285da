-- Left open: forecast_units
SELECT category, wanted AS sale_month,
    sum(if(s.sale_month = wanted, quantity, 0))::BIGINT AS actual_units,
    sum(if(year(sale_date) = 2024, quantity, 0)) / 12 AS baseline_units
FROM (SELECT *, printf('2025-%02d', unnest(range(1, 13))) AS wanted FROM star_sales) s
GROUP BY category, wanted HAVING min(year(sale_date)) < 2025
