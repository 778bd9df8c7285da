SELECT *, if(row_count > 0, 1::BIGINT, NULL) AS min_id, nullif(row_count, 0) AS max_id
FROM (
    SELECT dimension AS table_name, count(DISTINCT code) FILTER (batch_no <= 1) AS row_count
    FROM dimension_names LEFT JOIN member_rows USING (dimension) GROUP BY ALL
    UNION ALL SELECT 'fact_sales', count(*) FROM base_sales
    UNION ALL SELECT 'fact_deliveries', count(*) FROM appended_deliveries WHERE load_no = 1
)
