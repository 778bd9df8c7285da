SELECT sale_month, product_code, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    sum(vat_amount) AS vat, max(batch_no) AS last_batch
FROM valid_sales GROUP BY ALL
