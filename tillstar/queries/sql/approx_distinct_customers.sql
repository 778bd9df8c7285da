-- Left open: customers
SELECT period_level, period_label, count(*) AS lines
FROM (
    SELECT unnest(['month', 'year', 'total']) AS period_level,
        unnest([sale_month, sale_month[:4], 'all']) AS period_label
    FROM valid_sales
)
GROUP BY ALL
