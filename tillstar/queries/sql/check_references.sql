WITH cited AS (
    SELECT d.*, customer_code, store_code
    FROM valid_deliveries d LEFT JOIN valid_sales ON source_seq = sale_ref
),
uses (constraint_name, value, holds) AS (
    SELECT 'sale_date', sale_date::VARCHAR, in_calendar FROM valid_sales
    UNION ALL SELECT 'sale_product', product_code,
        product_code IN (SELECT product_code FROM current_products) FROM valid_sales
    UNION ALL SELECT 'sale_customer', customer_code,
        customer_code IN (SELECT customer_code FROM current_customers) FROM valid_sales
    UNION ALL SELECT 'sale_store', store_code,
        store_code IN (SELECT store_code FROM current_stores) FROM valid_sales
    UNION ALL SELECT 'delivery_sale', sale_ref::VARCHAR,
        sale_ref IN (SELECT source_seq FROM star_sales) FROM cited
    UNION ALL SELECT 'ship_date', ship_date::VARCHAR, ships_in_calendar FROM cited
    UNION ALL SELECT 'delivery_date', delivery_date::VARCHAR, arrives_in_calendar FROM cited
    UNION ALL SELECT 'delivery_carrier', carrier_code,
        cited_carrier IN (SELECT carrier_no FROM carriers WHERE carrier_no >= 0) FROM cited
    UNION ALL SELECT 'delivery_warehouse', nullif(warehouse_code, ''),
        cited_warehouse IN (SELECT warehouse_no FROM numbered_warehouses) FROM cited
    UNION ALL SELECT 'delivery_status', status_code,
        cited_status IN (SELECT status_no FROM numbered_statuses) FROM cited
    UNION ALL SELECT 'delivery_customer', customer_code,
        customer_code IN (SELECT customer_code FROM current_customers) FROM cited
    UNION ALL SELECT 'delivery_store', store_code,
        store_code IN (SELECT store_code FROM current_stores) FROM cited
    UNION ALL SELECT 'reject_run', run_id::VARCHAR,
        run_id IN (SELECT run_id FROM run_history) FROM reject_history
    UNION ALL SELECT unnest(['sale_date', 'sale_product', 'sale_customer', 'sale_store',
        'delivery_sale', 'ship_date', 'delivery_date', 'delivery_carrier', 'delivery_warehouse',
        'delivery_status', 'delivery_customer', 'delivery_store', 'reject_run']), NULL, NULL
)
SELECT constraint_name, count(value) AS checked, count(value) FILTER (holds IS NOT true) AS violations,
    count(DISTINCT value) FILTER (holds IS NOT true) AS missing_values
FROM uses GROUP BY ALL
