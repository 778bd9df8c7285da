WITH reworded AS (
    SELECT status_code FROM current_statuses now
    JOIN (
        SELECT DISTINCT ON (status_code) * FROM cleaned_statuses
        WHERE batch_no <= 1 ORDER BY batch_no DESC, row_no DESC
    ) before USING (status_code)
    WHERE now.description <> before.description
),
stored AS (
    SELECT dimension AS table_name, if(min(batch_no) <= 1, 1, 2) AS first_load,
        first_load = 1 AND CASE dimension
            WHEN 'dim_carrier' THEN true
            WHEN 'dim_status' THEN code IN (SELECT * FROM reworded)
            ELSE max(batch_no) > 1 END AS updated
    FROM member_rows GROUP BY dimension, code
    UNION ALL SELECT 'fact_sales', load_no, false FROM appended_sales
    UNION ALL SELECT 'fact_deliveries', load_no, false FROM appended_deliveries
),
slots AS (
    SELECT unnest([1, 2]) AS load_no, dimension AS table_name
    FROM (
        SELECT dimension FROM dimension_names
        UNION ALL SELECT unnest(['fact_sales', 'fact_deliveries'])
    )
)
SELECT load_no, table_name, count(*) FILTER (first_load = load_no) AS inserted,
    count(*) FILTER (updated AND load_no = 2) AS updated,
    count(*) FILTER (first_load <= load_no) AS row_count
FROM slots LEFT JOIN stored USING (table_name)
GROUP BY load_no, table_name
