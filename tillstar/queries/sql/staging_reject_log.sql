SELECT 'STG_EstadoDelPedido' AS source_table, row_no AS row_id,
    format('CodEstado: {}, Descripcion: {}', coalesce(status_code, 'NULL'),
        coalesce(description, 'NULL')) AS record_text,
    if(trim(status_code, ' ') <> '', 'Descripcion_Estado nulo o vacío', 'CodEstado nulo o vacío')
        AS reason
FROM status_rows WHERE NOT valid
UNION ALL
SELECT 'STG_Almacenes', row_no,
    format('CodAlmacen: {}, Nombre: {}', coalesce(warehouse_code, 'NULL'),
        coalesce(warehouse_name, 'NULL')),
    'Campos críticos nulos o vacíos'
FROM warehouse_rows WHERE NOT valid
UNION ALL
SELECT *, 'Datos inválidos o campos críticos nulos'
FROM (
    SELECT if(batch_no <= 1, 'STG_Ventas', 'STG_Ventas_Add'), source_seq,
        format('Fecha={} | Producto={}', coalesce(sale_date, 'NULL'), coalesce(product_code, 'NULL'))
    FROM sale_rows WHERE NOT valid
    UNION ALL SELECT 'STG_Clientes', row_no, 'CodCliente=' || coalesce(customer_code, 'NULL')
    FROM customer_rows WHERE NOT valid
    UNION ALL SELECT 'STG_Productos', row_no, 'CodigoProducto=' || coalesce(product_code, 'NULL')
    FROM product_rows WHERE NOT valid
    UNION ALL SELECT 'STG_Tiendas', row_no, 'CodigoTienda=' || coalesce(store_code, 'NULL')
    FROM store_rows WHERE NOT valid
    UNION ALL SELECT 'STG_Entregas', row_no, 'CodEntrega=' || coalesce(delivery_code, 'NULL')
    FROM delivery_rows WHERE NOT valid
)
