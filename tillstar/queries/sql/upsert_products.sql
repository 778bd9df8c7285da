-- Left open: product_id, first_id
SELECT * EXCLUDE (row_no, batch_no),
    CASE WHEN batch_no <= 1 THEN 'untouched'
        WHEN product_code IN (SELECT product_code FROM cleaned_products WHERE batch_no <= 1)
            THEN 'updated'
        ELSE 'inserted' END AS action
FROM current_products
