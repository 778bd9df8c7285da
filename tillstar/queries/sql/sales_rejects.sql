SELECT source_seq, 'INT_Ventas' AS source_table,
    format('Fecha={}, Producto={}, Cliente={}, Tienda={}', sale_date::VARCHAR, product_code,
        customer_code, store_code) AS record_text,
    CASE WHEN NOT in_calendar THEN format('Fecha [{}] no existe en Dim_Tiempo', sale_date::VARCHAR)
        WHEN product_code NOT IN (SELECT product_code FROM current_products)
            THEN format('Producto [{}] no existe en Dim_Producto', product_code)
        WHEN customer_code NOT IN (SELECT customer_code FROM current_customers)
            THEN format('Cliente [{}] no existe en Dim_Cliente', customer_code)
        ELSE format('Tienda [{}] no existe en Dim_Tienda', store_code) END AS reason
FROM valid_sales ANTI JOIN star_sales USING (source_seq)
