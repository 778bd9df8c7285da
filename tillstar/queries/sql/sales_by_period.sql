SELECT period_level, period_label, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    sum(vat_amount) AS vat, sum(net) + sum(vat_amount) AS gross
FROM (
    SELECT *, unnest(['month', 'quarter', 'semester', 'year', 'total']) AS period_level,
        unnest([sale_month, year(sale_date) || '-Q' || quarter(sale_date),
            year(sale_date) || if(month(sale_date) <= 6, '-S1', '-S2'), sale_month[:4], 'all'])
            AS period_label
    FROM star_sales
)
GROUP BY ALL
