SELECT sale_month, store_type, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    sum(vat_amount) AS vat, count(DISTINCT customer_code) AS customers,
    coalesce(sum(parcels), 0)::BIGINT AS deliveries, coalesce(sum(dated), 0)::BIGINT AS delivered
FROM star_sales
LEFT JOIN (
    SELECT source_seq, count(*) AS parcels, count(delivery_date) AS dated
    FROM star_deliveries GROUP BY ALL
) USING (source_seq)
GROUP BY ALL
