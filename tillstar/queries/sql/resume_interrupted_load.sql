SELECT sale_month, count(*) AS lines, sum(net) AS net, sum(vat_amount) AS vat,
    coalesce(sum(parcels), 0)::BIGINT AS deliveries
FROM appended_sales
LEFT JOIN (SELECT source_seq, count(*) AS parcels FROM appended_deliveries GROUP BY ALL)
    USING (source_seq)
GROUP BY ALL
