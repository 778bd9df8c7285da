-- Left open: sale_id
SELECT source_seq, date_key, product_code, customer_code, store_code, quantity, unit_price, vat_amount,
    load_no
FROM appended_sales
