-- Left open: delivery_id
SELECT delivery_code, source_seq, ship_date_key, delivery_date_key, carrier_no, warehouse_no, status_no,
    customer_code, store_code, 1 AS item_count, 0::DECIMAL(18, 2) AS delivery_cost, estimated_date,
    load_no
FROM star_deliveries
