-- Left open: store_id, first_id
SELECT * EXCLUDE (row_no, batch_no),
    CASE WHEN batch_no <= 1 THEN 'untouched'
        WHEN store_code IN (SELECT store_code FROM cleaned_stores WHERE batch_no <= 1)
            THEN 'updated'
        ELSE 'inserted' END AS action
FROM current_stores
