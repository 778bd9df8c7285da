WITH keyed AS (SELECT *, row_number() OVER (ORDER BY source_seq) AS sale_id FROM star_sales)
SELECT DISTINCT row_no, delivery_code, i.source_seq AS intended_seq, k.source_seq AS keyed_seq,
    i.customer_code = k.customer_code AS same_customer
FROM valid_deliveries
LEFT JOIN keyed i ON i.source_seq = sale_ref
LEFT JOIN keyed k ON k.sale_id = sale_ref
WHERE i.source_seq IS DISTINCT FROM k.source_seq
