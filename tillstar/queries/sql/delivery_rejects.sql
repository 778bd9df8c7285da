SELECT row_no, 'INT_Entregas' AS source_table, 'CodEntrega=' || delivery_code AS record_text,
    CASE WHEN source_seq IS NULL THEN 'Venta inexistente'
        WHEN NOT arrives_in_calendar THEN 'Fecha de entrega inválida'
        WHEN NOT ships_in_calendar THEN 'Datos inválidos o campos críticos nulos' END AS reason,
    source_seq IS NOT NULL AND ships_in_calendar AS still_loadable
FROM valid_deliveries LEFT JOIN star_sales ON source_seq = sale_ref
WHERE reason IS NOT NULL
