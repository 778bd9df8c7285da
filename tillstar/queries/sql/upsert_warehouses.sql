-- Left open: warehouse_id, first_id
SELECT * EXCLUDE (row_no, batch_no, postal_code, warehouse_type, active),
    CASE WHEN batch_no <= 1 THEN 'untouched'
        WHEN warehouse_code IN (SELECT warehouse_code FROM cleaned_warehouses WHERE batch_no <= 1)
            THEN 'updated'
        ELSE 'inserted' END AS action
FROM current_warehouses
