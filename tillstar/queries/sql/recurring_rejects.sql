WITH completed AS (
    SELECT run_id, process_name, rank() OVER (PARTITION BY process_name ORDER BY run_id) AS turn,
        max(run_id) OVER (PARTITION BY process_name) AS latest
    FROM run_history WHERE run_state = 'COMPLETADO'
),
logged AS (
    SELECT *, turn - dense_rank() OVER (
        PARTITION BY process_name, source_table, record_text, reason ORDER BY turn) AS streak
    FROM reject_history JOIN completed USING (run_id)
)
SELECT source_table, record_text, reason, min(run_id) AS first_run, max(run_id) AS last_run,
    count(DISTINCT run_id) AS runs, count(*) AS rejects, max(run_id) = max(latest) AS still_open
FROM logged
GROUP BY source_table, record_text, reason, process_name, streak
HAVING runs >= 2
