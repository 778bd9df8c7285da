-- Common table expressions that every other file in this folder may use.
status_rows AS (
    SELECT *, coalesce(trim(status_code, ' ') <> '' AND trim(description, ' ') <> '', false) AS valid
    FROM status_feed
),
warehouse_rows AS (
    SELECT *,
        coalesce(trim(warehouse_code, ' ') <> '' AND trim(warehouse_name, ' ') <> '', false) AS valid
    FROM warehouse_feed
),
customer_rows AS (
    SELECT *,
        coalesce(trim(customer_code, ' ') <> '' AND trim(customer_name, ' ') <> ''
            AND trim(locality, ' ') <> '' AND trim(province, ' ') <> '', false) AS valid
    FROM customer_feed
),
product_rows AS (
    SELECT *,
        coalesce(trim(product_code, ' ') <> '' AND trim(description, ' ') <> ''
            AND trim(category, ' ') <> '' AND trim(brand, ' ') <> '', false) AS valid,
        CASE WHEN regexp_full_match(cost_price, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
            THEN try_cast(replace(cost_price, ',', '.') AS DECIMAL(18, 2)) END AS cost,
        CASE WHEN regexp_full_match(list_price, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
            THEN try_cast(replace(list_price, ',', '.') AS DECIMAL(18, 2)) END AS price
    FROM product_feed
),
store_rows AS (
    SELECT *,
        coalesce(trim(store_code, ' ') <> '' AND trim(description, ' ') <> ''
            AND trim(locality, ' ') <> '' AND trim(province, ' ') <> ''
            AND trim(store_type, ' ') <> '', false) AS valid
    FROM store_feed
),
sale_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                sale_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            AND trim(sale_date) NOT LIKE '0000%'
            THEN try_cast(trim(sale_date)[:10] AS DATE) END AS sold_on,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
            THEN try_cast(quantity AS INTEGER) END AS items,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
            THEN try_cast(replace(unit_price, ',', '.') AS DECIMAL(18, 2)) END AS price,
        try_cast(items * price::DECIMAL(38, 2) AS DECIMAL(18, 2)) AS net,
        coalesce(sold_on IS NOT NULL AND items > 0 AND price >= 0 AND net IS NOT NULL
            AND trim(product_code, ' ') <> '' AND trim(customer_code, ' ') <> ''
            AND trim(store_code, ' ') <> '', false) AS valid
    FROM sales_feed
),
delivery_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                ship_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            AND trim(ship_date) NOT LIKE '0000%'
            THEN try_cast(trim(ship_date)[:10] AS DATE) END AS shipped_on,
        CASE WHEN regexp_full_match(
                delivery_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            AND trim(delivery_date) NOT LIKE '0000%'
            THEN try_cast(trim(delivery_date)[:10] AS DATE) END AS delivered_on,
        CASE WHEN regexp_full_match(carrier_code, ' *[+-]?\d+ *')
            THEN try_cast(carrier_code AS INTEGER) END AS cited_carrier,
        CASE WHEN regexp_full_match(warehouse_code, ' *[+-]?\d+ *')
            THEN try_cast(warehouse_code AS INTEGER) END AS cited_warehouse,
        CASE WHEN regexp_full_match(status_code, ' *[+-]?\d+ *')
            THEN try_cast(status_code AS INTEGER) END AS cited_status,
        coalesce(trim(delivery_code, ' ') <> '' AND trim(carrier_code, ' ') <> ''
            AND trim(status_code, ' ') <> ''
            AND coalesce(delivered_on, shipped_on) >= shipped_on, false) AS valid
    FROM delivery_feed
),
cleaned_statuses AS (
    SELECT row_no, batch_no, upper(trim(status_code, ' ')) AS status_code,
        trim(description, ' ') AS description,
        CASE WHEN regexp_matches(lowered, 'entregad|completad') THEN 'Completado'
            WHEN regexp_matches(lowered, 'cancelad|devuelt') THEN 'Cancelado'
            ELSE 'En Proceso' END AS status_type,
        coalesce(list_position(list_transform(
            ['preparaci', 'empaqu', 'despach|env', '(?s)tr.*nsito|camino', 'entregad', 'devuelt',
                'cancelad'],
            lambda pattern: regexp_matches(lowered, pattern)), true), 99)::INTEGER AS sequence_no,
        regexp_matches(lowered, 'entregad|cancelad|devuelt') AS is_final
    FROM (SELECT *, lower(description) AS lowered FROM status_rows WHERE valid)
),
cleaned_warehouses AS (
    SELECT row_no, batch_no, upper(trim(warehouse_code, ' ')) AS warehouse_code,
        trim(warehouse_name, ' ') AS warehouse_name, trim(location_text, ' ') AS location_text,
        CASE WHEN comma > 0 THEN trim(substr(location_text, 1, comma - 1), ' ') END AS city,
        trim(substr(location_text, comma + 1), ' ') AS province,
        NULL::VARCHAR AS postal_code, 'Principal' AS warehouse_type, true AS active
    FROM (SELECT *, instr(location_text, ',') AS comma FROM warehouse_rows WHERE valid)
),
cleaned_customers AS (
    SELECT row_no, batch_no, upper(trim(customer_code, ' ')) AS customer_code,
        trim(customer_name, ' ') AS customer_name, nullif(trim(phone, ' '), '') AS phone,
        nullif(lower(trim(email, ' ')), '') AS email, nullif(trim(address, ' '), '') AS address,
        trim(locality, ' ') AS locality, upper(trim(province, ' ')) AS province,
        nullif(trim(postal_code, ' '), '') AS postal_code
    FROM customer_rows WHERE valid
),
cleaned_products AS (
    SELECT row_no, batch_no, upper(trim(product_code, ' ')) AS product_code,
        trim(description, ' ') AS description, upper(trim(category, ' ')) AS category,
        upper(trim(brand, ' ')) AS brand, greatest(cost, 0)::DECIMAL(18, 2) AS cost_price,
        greatest(price, 0)::DECIMAL(18, 2) AS list_price
    FROM product_rows WHERE valid
),
cleaned_stores AS (
    SELECT row_no, batch_no, upper(trim(store_code, ' ')) AS store_code,
        trim(description, ' ') AS description, nullif(trim(address, ' '), '') AS address,
        trim(locality, ' ') AS locality, upper(trim(province, ' ')) AS province,
        nullif(trim(postal_code, ' '), '') AS postal_code, upper(trim(store_type, ' ')) AS store_type
    FROM store_rows WHERE valid
),
valid_sales AS (
    SELECT source_seq, batch_no, sold_on AS sale_date, upper(trim(product_code, ' ')) AS product_code,
        upper(trim(customer_code, ' ')) AS customer_code, upper(trim(store_code, ' ')) AS store_code,
        items AS quantity, price AS unit_price, net,
        round(net::DECIMAL(38, 2) * 0.21, 2)::DECIMAL(18, 2) AS vat_amount,
        strftime(sold_on, '%Y-%m') AS sale_month, strftime(sold_on, '%Y%m%d')::INTEGER AS date_key,
        year(sold_on) BETWEEN 2020 AND 2030 AS in_calendar, if(batch_no <= 1, 1, 2) AS load_no
    FROM sale_rows WHERE valid
),
valid_deliveries AS (
    SELECT row_no, batch_no, upper(trim(delivery_code, ' ')) AS delivery_code, sale_ref,
        upper(trim(carrier_code, ' ')) AS carrier_code,
        upper(trim(warehouse_code, ' ')) AS warehouse_code,
        upper(trim(status_code, ' ')) AS status_code, shipped_on AS ship_date,
        delivered_on AS delivery_date, cited_carrier, cited_warehouse, cited_status,
        year(shipped_on) BETWEEN 2020 AND 2030 AS ships_in_calendar,
        coalesce(year(delivered_on) BETWEEN 2020 AND 2030, false) AS arrives_in_calendar,
        if(batch_no <= 1, 1, 2) AS load_no
    FROM delivery_rows WHERE valid
),
carrier_mentions AS (
    SELECT batch_no, cited_carrier AS carrier_no, upper(trim(carrier_name, ' ')) AS carrier_name
    FROM delivery_rows WHERE cited_carrier IS NOT NULL AND carrier_name IS NOT NULL
),
carriers AS (SELECT carrier_no, max(carrier_name) AS carrier_name FROM carrier_mentions GROUP BY ALL),
current_statuses AS (
    SELECT DISTINCT ON (status_code) * FROM cleaned_statuses ORDER BY batch_no DESC, row_no DESC
),
current_warehouses AS (
    SELECT DISTINCT ON (warehouse_code) * FROM cleaned_warehouses ORDER BY batch_no DESC, row_no DESC
),
current_customers AS (
    SELECT DISTINCT ON (customer_code) * FROM cleaned_customers ORDER BY batch_no DESC, row_no DESC
),
current_products AS (
    SELECT DISTINCT ON (product_code) * FROM cleaned_products ORDER BY batch_no DESC, row_no DESC
),
current_stores AS (
    SELECT DISTINCT ON (store_code) * FROM cleaned_stores ORDER BY batch_no DESC, row_no DESC
),
numbered_statuses AS (
    SELECT DISTINCT ON (status_no) try_cast(status_code AS INTEGER) AS status_no, *
    FROM current_statuses WHERE regexp_full_match(status_code, '[+-]?\d+') AND status_no >= 0
    ORDER BY batch_no DESC, row_no DESC
),
numbered_warehouses AS (
    SELECT DISTINCT ON (warehouse_no) try_cast(warehouse_code AS INTEGER) AS warehouse_no, *
    FROM current_warehouses WHERE regexp_full_match(warehouse_code, '[+-]?\d+') AND warehouse_no >= 0
    ORDER BY batch_no DESC, row_no DESC
),
-- One row per valid row of a dimension's feed.
member_rows AS (
    SELECT 'statuses' AS clean_table, 'dim_status' AS dimension, batch_no, status_code AS code
    FROM cleaned_statuses
    UNION ALL SELECT 'warehouses', 'dim_warehouse', batch_no, warehouse_code FROM cleaned_warehouses
    UNION ALL SELECT 'customers', 'dim_customer', batch_no, customer_code FROM cleaned_customers
    UNION ALL SELECT 'products', 'dim_product', batch_no, product_code FROM cleaned_products
    UNION ALL SELECT 'stores', 'dim_store', batch_no, store_code FROM cleaned_stores
    UNION ALL SELECT 'carriers', 'dim_carrier', batch_no, carrier_no::VARCHAR FROM carrier_mentions
),
dimension_names (clean_table, dimension) AS (
    VALUES ('statuses', 'dim_status'), ('warehouses', 'dim_warehouse'), ('customers', 'dim_customer'),
        ('products', 'dim_product'), ('stores', 'dim_store'), ('carriers', 'dim_carrier')
),
-- One row per raw row and clean table that it feeds.
raw_rows AS (
    SELECT 'statuses' AS clean_table, batch_no, valid FROM status_rows
    UNION ALL SELECT 'warehouses', batch_no, valid FROM warehouse_rows
    UNION ALL SELECT 'customers', batch_no, valid FROM customer_rows
    UNION ALL SELECT 'products', batch_no, valid FROM product_rows
    UNION ALL SELECT 'stores', batch_no, valid FROM store_rows
    UNION ALL SELECT 'sales', batch_no, valid FROM sale_rows
    UNION ALL SELECT 'deliveries', batch_no, valid FROM delivery_rows
    UNION ALL SELECT 'carriers', batch_no, cited_carrier IS NOT NULL AND carrier_name IS NOT NULL
    FROM delivery_rows
),
star_sales AS (
    SELECT s.*, p.category, p.brand, p.cost_price, c.province AS customer_province, t.store_type,
        t.province AS store_province
    FROM valid_sales s
    JOIN current_products p USING (product_code)
    JOIN current_customers c USING (customer_code)
    JOIN current_stores t USING (store_code)
    WHERE in_calendar
),
-- What a load of the base rows alone stores, and what a second load of the later rows makes of it.
base_sales AS (
    SELECT * FROM star_sales
    WHERE load_no = 1
        AND product_code IN (SELECT product_code FROM cleaned_products WHERE batch_no <= 1)
        AND customer_code IN (SELECT customer_code FROM cleaned_customers WHERE batch_no <= 1)
        AND store_code IN (SELECT store_code FROM cleaned_stores WHERE batch_no <= 1)
),
appended_sales AS (
    SELECT * FROM base_sales
    UNION ALL
    SELECT * FROM (SELECT * FROM star_sales WHERE load_no = 2)
    ANTI JOIN base_sales USING (sale_date, product_code, customer_code, store_code, quantity, unit_price)
),
reprocessed_sales AS (
    SELECT * FROM base_sales
    WHERE sale_date NOT IN (SELECT sale_date FROM valid_sales WHERE load_no = 2)
    UNION ALL
    SELECT * FROM star_sales WHERE load_no = 2
),
loadable_deliveries AS (
    SELECT d.row_no, d.batch_no, d.load_no, delivery_code, ship_date,
        if(arrives_in_calendar, d.delivery_date, NULL) AS delivery_date,
        strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
        if(arrives_in_calendar, strftime(d.delivery_date, '%Y%m%d')::INTEGER, NULL)
            AS delivery_date_key,
        coalesce(carrier_no, -1) AS carrier_no, coalesce(warehouse_no, -1) AS warehouse_no,
        coalesce(status_no, -1) AS status_no, sale_date + 5 AS estimated_date,
        s.* EXCLUDE (batch_no, load_no)
    FROM valid_deliveries d
    JOIN star_sales s ON source_seq = sale_ref
    LEFT JOIN carriers ON carrier_no = cited_carrier AND carrier_no >= 0
    LEFT JOIN numbered_warehouses ON warehouse_no = cited_warehouse
    LEFT JOIN numbered_statuses ON status_no = cited_status
    WHERE ships_in_calendar
),
star_deliveries AS (
    SELECT DISTINCT ON (delivery_code) * FROM loadable_deliveries ORDER BY batch_no, row_no
),
appended_deliveries AS (
    SELECT DISTINCT ON (delivery_code) d.*
    FROM loadable_deliveries d JOIN appended_sales s USING (source_seq)
    WHERE s.load_no <= d.load_no
    ORDER BY d.batch_no, row_no
),
basket_contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_code, store_code, sale_date) AS basket,
        product_code
    FROM star_sales
),
buying_habits AS (
    SELECT customer_code,
        ((SELECT max(sale_date) FROM star_sales) - max(sale_date))::INTEGER AS recency_days,
        count(DISTINCT sale_date) AS purchase_days, sum(net) AS net
    FROM star_sales GROUP BY customer_code
),
repeated_codes AS (
    SELECT feed_name, batch_no, code, count(*) AS row_count
    FROM (
        SELECT 'status_feed' AS feed_name, batch_no, status_code AS code
        FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaned_statuses)
        UNION ALL SELECT 'warehouse_feed', batch_no, warehouse_code
        FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaned_warehouses)
        UNION ALL SELECT 'customer_feed', batch_no, customer_code
        FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaned_customers)
        UNION ALL SELECT 'product_feed', batch_no, product_code
        FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaned_products)
        UNION ALL SELECT 'store_feed', batch_no, store_code
        FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaned_stores)
        UNION ALL SELECT 'delivery_feed', batch_no, delivery_code FROM valid_deliveries
    )
    GROUP BY ALL HAVING count(*) > 1
),
cleaned_values AS (
    SELECT 'status_feed' AS feed_name, batch_no, column_name, value FROM cleaned_statuses
    UNPIVOT (value FOR column_name IN (status_code, description))
    UNION ALL SELECT 'warehouse_feed', batch_no, column_name, value FROM cleaned_warehouses
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (warehouse_code, warehouse_name, location_text))
    UNION ALL SELECT 'customer_feed', batch_no, column_name, value FROM cleaned_customers
    UNPIVOT (value FOR column_name IN (
        customer_code, customer_name, phone, email, address, locality, province, postal_code))
    UNION ALL SELECT 'product_feed', batch_no, column_name, value FROM cleaned_products
    UNPIVOT (value FOR column_name IN (product_code, description, category, brand))
    UNION ALL SELECT 'store_feed', batch_no, column_name, value FROM cleaned_stores
    UNPIVOT (value FOR column_name IN (
        store_code, description, address, locality, province, postal_code, store_type))
    UNION ALL SELECT 'sales_feed', batch_no, column_name, value FROM valid_sales
    UNPIVOT (value FOR column_name IN (product_code, customer_code, store_code))
    UNION ALL SELECT 'delivery_feed', batch_no, column_name, value FROM valid_deliveries
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (delivery_code, carrier_code, warehouse_code, status_code))
),
broken_rules AS (
    SELECT feed_name, batch_no, column_name, if(value IS NULL, 'not_null', 'width') AS rule_name,
        count(*) AS violations, max(length(value))::INTEGER AS longest
    FROM cleaned_values
    WHERE value IS NULL OR length(value) > CASE
        WHEN column_name IN ('status_code', 'postal_code') THEN 20
        WHEN column_name IN ('warehouse_code', 'customer_code', 'store_code', 'delivery_code',
            'carrier_code', 'phone', 'store_type') THEN 50
        WHEN column_name IN ('product_code', 'category', 'brand', 'locality', 'province')
            OR feed_name = 'status_feed' THEN 100
        ELSE 255 END
    GROUP BY ALL
),
feed_headers (feed_name, headers) AS (
    SELECT unnest(['Ventas', 'Ventas_add']), ['FechaVenta', 'CodigoProducto', 'Producto', 'Cantidad',
        'PrecioVenta', 'CodigoCliente', 'Cliente', 'CodigoTienda', 'Tienda']
    UNION ALL SELECT 'Entregas', ['CodEntrega', 'CodVenta', 'CodProveedor', 'Proveedor', 'CodAlmacen',
        'Almacen', 'CodEstado', 'Estado', 'Fecha_Envio', 'Fecha_Entrega']
    UNION ALL SELECT 'Clientes', ['CodCliente', 'RazonSocial', 'Telefono', 'Mail', 'Direccion',
        'Localidad', 'Provincia', 'CP']
    UNION ALL SELECT 'Productos', ['CodigoProducto', 'Descripcion', 'Categoria', 'Marca',
        'PrecioCosto', 'PrecioVentaSugerido']
    UNION ALL SELECT 'Tiendas', ['CodigoTienda', 'Descripcion', 'Direccion', 'Localidad', 'Provincia',
        'CP', 'TipoTienda']
    UNION ALL SELECT 'Almacenes', ['CodAlmacen', 'Nombre_Almacen', 'Ubicacion']
    UNION ALL SELECT 'EstadoDelPedido', ['CodEstado', 'Descripcion_Estado']
),
split_records AS (
    SELECT drop_no, feed_name, file_no, record_text,
        row_number() OVER (PARTITION BY drop_no, feed_name, file_no ORDER BY line_no, record_id) AS nth,
        list_transform(
            regexp_extract_all(
                ',' || if(nth = 1, regexp_replace(record_text, '^\x{FEFF}', ''), record_text),
                ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM csv_records
),
csv_files AS (
    SELECT drop_no, feed_name, file_no, fields AS names, headers,
        list_filter(coalesce(headers, []), lambda name: NOT list_contains(fields, name)) AS missing
    FROM split_records LEFT JOIN feed_headers USING (feed_name) WHERE nth = 1
),
data_records AS (
    SELECT f.*, fields,
        row_number() OVER (PARTITION BY drop_no, feed_name, file_no ORDER BY nth) AS record_no,
        list_transform(headers, lambda name: coalesce(CASE
            WHEN name NOT LIKE 'Fecha%' THEN fields[list_position(names, name)]
            WHEN regexp_full_match(fields[list_position(names, name)],
                    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                AND trim(fields[list_position(names, name)]) NOT LIKE '0000%'
                THEN try_cast(trim(fields[list_position(names, name)])[:10] AS DATE)::VARCHAR
            END, '')) AS field_values
    FROM split_records JOIN csv_files f USING (drop_no, feed_name, file_no)
    WHERE nth > 1 AND record_text <> ''
)
