SELECT DISTINCT row_no, delivery_code, source_seq, sale_date, ship_date, customer_code, store_code,
    (ship_date - sale_date)::INTEGER AS dispatch_days
FROM valid_deliveries JOIN valid_sales ON source_seq = sale_ref
