WITH staged AS (
    SELECT if(clean_table = 'sales' AND batch_no > 1, 'sales_add', clean_table) AS table_name, batch_no
    FROM raw_rows
),
inputs AS (
    SELECT unnest(['statuses', 'warehouses', 'customers', 'products', 'stores', 'deliveries', 'sales'])
        AS table_name
)
SELECT 'staging' AS layer, table_name, count(batch_no) AS rows_before, count(batch_no) AS rows_after
FROM (SELECT * FROM inputs UNION ALL SELECT 'sales_add') LEFT JOIN staged USING (table_name)
GROUP BY ALL
UNION ALL SELECT 'clean', table_name, 0, 0 FROM (SELECT * FROM inputs UNION ALL SELECT 'carriers')
UNION ALL SELECT 'star', dimension, 0, 0 FROM dimension_names
UNION ALL SELECT 'star', unnest(['dim_date', 'fact_sales', 'fact_deliveries']), 0, 0
UNION ALL SELECT 'log', 'run_log', count(*), 0 FROM run_history
UNION ALL SELECT 'log', 'reject_log', count(*), 0 FROM reject_history
