SELECT batch_no, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    count(*) FILTER (trim(value, ' ') <> '' AND CASE column_name
        WHEN 'sale_date' THEN sold_on IS NULL
        WHEN 'quantity' THEN items IS NULL
        WHEN 'unit_price' THEN price IS NULL END) AS unreadable_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM sale_rows
UNPIVOT INCLUDE NULLS (value FOR column_name IN (sale_date, product_code, product_name, quantity,
    unit_price, customer_code, customer_name, store_code, store_name))
GROUP BY batch_no, column_name
