SELECT (SELECT coalesce(max(run_id), 0) FROM run_history)
    + row_number() OVER (ORDER BY batch_no NULLS LAST) AS run_id, *
FROM (
    SELECT 'STG_to_INT_Completo' AS process_name, batch_no, 'COMPLETADO' AS run_state,
        count(*) FILTER (valid) AS rows_processed, count(*) FILTER (valid) AS rows_inserted,
        0::BIGINT AS rows_updated, count(*) FILTER (NOT valid) AS rows_rejected, false AS has_error
    FROM sale_rows GROUP BY batch_no
    UNION ALL SELECT 'INT_to_DW_Completo', NULL, 'ERROR', NULL, NULL, NULL, NULL, true
)
