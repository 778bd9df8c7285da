SELECT sale_date, store_code, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    sum(vat_amount) AS vat
FROM valid_sales GROUP BY ALL
