-- Left open: customer_id
SELECT * EXCLUDE (row_no, batch_no), batch_no, row_no FROM current_customers
