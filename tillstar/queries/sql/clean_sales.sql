SELECT source_seq, batch_no, sale_date, product_code, customer_code, store_code, quantity, unit_price,
    vat_amount
FROM valid_sales
