WITH newest AS (SELECT max(batch_no) AS batch_no FROM raw_rows)
SELECT *, row_count = 0 AS is_empty
FROM (
    SELECT 'dim_date' AS table_name, DATE '2030-12-31' - DATE '2020-01-01' + 1 AS row_count,
        DATE '2020-01-01' AS first_date, DATE '2030-12-31' AS last_date
    UNION ALL
    SELECT clean_table, count(DISTINCT code), NULL, NULL
    FROM dimension_names
    LEFT JOIN (SELECT * FROM member_rows JOIN newest USING (batch_no)) USING (clean_table)
    GROUP BY clean_table
    UNION ALL
    SELECT 'sales', count(*), min(sale_date), max(sale_date)
    FROM valid_sales JOIN newest USING (batch_no)
    UNION ALL
    SELECT 'deliveries', count(*), min(ship_date), max(ship_date)
    FROM valid_deliveries JOIN newest USING (batch_no)
)
