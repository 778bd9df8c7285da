SELECT sale_month, category, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    sum(vat_amount) AS vat, sum(net) + sum(vat_amount) AS gross
FROM star_sales GROUP BY ALL
