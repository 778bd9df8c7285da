WITH accepted AS (
    SELECT DISTINCT drop_no, feed_name FROM csv_files
    WHERE headers IS NOT NULL AND drop_no NOT IN (SELECT drop_no FROM csv_files WHERE missing <> [])
),
-- For each load, the drop whose rows each staging table holds at that time.
staged AS (
    SELECT loaded_drop, feed_name, max(drop_no) AS drop_no
    FROM (SELECT DISTINCT drop_no AS loaded_drop FROM accepted)
    JOIN accepted ON drop_no <= loaded_drop GROUP BY ALL
),
records AS (
    SELECT drop_no, feed_name, file_no, record_no,
        list_transform(field_values, lambda field: upper(trim(field, ' '))) AS f
    FROM data_records SEMI JOIN accepted USING (drop_no, feed_name)
),
members AS (
    SELECT feed_name AS kind, f[1] AS code, min(drop_no) AS since
    FROM records
    WHERE '' NOT IN (f[1], f[2]) AND CASE feed_name
        WHEN 'Productos' THEN '' NOT IN (f[3], f[4])
        WHEN 'Clientes' THEN '' NOT IN (f[6], f[7])
        WHEN 'Tiendas' THEN '' NOT IN (f[4], f[5], f[7]) END
    GROUP BY ALL
),
numbered AS (
    SELECT drop_no, feed_name,
        row_number() OVER (ORDER BY drop_no, feed_name, file_no, record_no) AS source_seq,
        try_cast(replace(f[1], '-', '') AS INTEGER) AS date_key,
        f[2] AS product_code, f[6] AS customer_code, f[8] AS store_code,
        CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '[+-]?(\d+[.,]?\d*|[.,]\d+)')
            THEN try_cast(replace(f[5], ',', '.') AS DECIMAL(18, 2)) END AS unit_price
    FROM records WHERE feed_name IN ('Ventas', 'Ventas_add')
),
stored_sales AS (
    SELECT source_seq, loaded_drop, date_key, product_code, customer_code, store_code, quantity,
        unit_price
    FROM numbered JOIN staged USING (drop_no, feed_name)
    JOIN members p ON p.kind = 'Productos' AND p.code = product_code
    JOIN members c ON c.kind = 'Clientes' AND c.code = customer_code
    JOIN members t ON t.kind = 'Tiendas' AND t.code = store_code
    WHERE date_key BETWEEN 20200101 AND 20301231 AND quantity > 0 AND unit_price >= 0
        AND try_cast(quantity * unit_price::DECIMAL(38, 2) AS DECIMAL(18, 2)) IS NOT NULL
        AND greatest(p.since, c.since, t.since) <= loaded_drop
    QUALIFY loaded_drop = min(loaded_drop) OVER (
        PARTITION BY date_key, product_code, customer_code, store_code, quantity, unit_price)
),
reports AS (
    SELECT loaded_drop AS offered_in, file_no, record_no, f[1] AS delivery_code,
        CASE WHEN regexp_full_match(f[2], '[+-]?\d+') THEN try_cast(f[2] AS BIGINT) END AS source_seq
    FROM records JOIN staged USING (drop_no, feed_name)
    WHERE feed_name = 'Entregas' AND '' NOT IN (f[1], f[3], f[7])
        AND f[9] BETWEEN '2020-01-01' AND '2030-12-31' AND (f[10] = '' OR f[10] >= f[9])
),
stored_deliveries AS (
    SELECT DISTINCT ON (delivery_code) delivery_code, source_seq
    FROM reports JOIN stored_sales USING (source_seq)
    WHERE loaded_drop <= offered_in
    ORDER BY offered_in, file_no, record_no
)
SELECT stored_sales.*, coalesce(codes, []) AS delivery_codes
FROM stored_sales LEFT JOIN (
    SELECT source_seq, list(delivery_code ORDER BY delivery_code) AS codes
    FROM stored_deliveries GROUP BY ALL
) USING (source_seq)
