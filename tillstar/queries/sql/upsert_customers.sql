-- Left open: customer_id, first_id
SELECT * EXCLUDE (row_no, batch_no),
    CASE WHEN batch_no <= 1 THEN 'untouched'
        WHEN customer_code IN (SELECT customer_code FROM cleaned_customers WHERE batch_no <= 1)
            THEN 'updated'
        ELSE 'inserted' END AS action
FROM current_customers
