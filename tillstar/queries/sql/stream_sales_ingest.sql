SELECT source_seq, batch_no, date_key, product_code, customer_code, store_code, quantity, unit_price,
    vat_amount
FROM star_sales
QUALIFY batch_no = min(batch_no) OVER (
    PARTITION BY sale_date, product_code, customer_code, store_code, quantity, unit_price)
