SELECT *
FROM (
    SELECT drop_no,
        row_number() OVER (PARTITION BY drop_no ORDER BY feed_name, file_no, record_no) AS source_seq,
        feed_name, try_cast(field_values[1] AS DATE) AS sale_date,
        upper(trim(field_values[2], ' ')) AS product_code,
        upper(trim(field_values[6], ' ')) AS customer_code,
        upper(trim(field_values[8], ' ')) AS store_code,
        CASE WHEN regexp_full_match(field_values[4], ' *[+-]?\d+ *')
            THEN try_cast(field_values[4] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(field_values[5], ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
            THEN try_cast(replace(field_values[5], ',', '.') AS DECIMAL(18, 2)) END AS unit_price
    FROM data_records
    WHERE feed_name IN ('Ventas', 'Ventas_add') AND missing = []
)
WHERE sale_date IS NOT NULL AND '' NOT IN (product_code, customer_code, store_code)
    AND quantity > 0 AND unit_price >= 0
    AND try_cast(quantity * unit_price::DECIMAL(38, 2) AS DECIMAL(18, 2)) IS NOT NULL
