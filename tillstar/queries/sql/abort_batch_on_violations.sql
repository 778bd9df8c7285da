WITH batches AS (
    SELECT batch_no, count(*) FILTER (valid AND clean_table = 'sales') AS sales,
        count(*) FILTER (valid AND clean_table = 'deliveries') AS deliveries
    FROM raw_rows GROUP BY ALL
),
checked AS (
    SELECT batch_no,
        (SELECT count(*) FROM repeated_codes r WHERE r.batch_no = b.batch_no) AS key_violations,
        (SELECT coalesce(sum(violations), 0)::BIGINT FROM broken_rules r WHERE r.batch_no = b.batch_no)
            AS rule_violations
    FROM batches b
),
runs AS (
    SELECT *, if(key_violations + rule_violations = 0, 'COMPLETADO', 'ERROR') AS run_state,
        max(if(key_violations + rule_violations = 0, batch_no, NULL)) OVER (ORDER BY batch_no)
            AS published_batch
    FROM checked
)
SELECT runs.*, coalesce(sales, 0) AS clean_sales, coalesce(deliveries, 0) AS clean_deliveries
FROM runs LEFT JOIN batches ON batches.batch_no = published_batch
