SELECT DISTINCT ON (process_name) process_name, run_id, run_state, rows_processed, rows_rejected,
    date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at))
        AS duration_seconds
FROM run_history
ORDER BY run_id DESC
