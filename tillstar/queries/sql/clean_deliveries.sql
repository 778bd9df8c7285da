SELECT row_no, batch_no, delivery_code, sale_ref, carrier_code, warehouse_code, status_code, ship_date,
    delivery_date, ship_date + 5 AS estimated_date, 1 AS item_count,
    150::DECIMAL(18, 2) AS delivery_cost
FROM valid_deliveries
