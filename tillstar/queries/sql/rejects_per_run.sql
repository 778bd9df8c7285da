WITH logged AS (
    SELECT run_id, [source_table, record_text, reason] AS problem,
        run_id = min(run_id) OVER (PARTITION BY source_table, record_text, reason) AS is_new
    FROM reject_history
)
SELECT run_id, process_name, run_state, count(problem) AS rejects, count(DISTINCT problem) AS problems,
    count(DISTINCT problem) FILTER (is_new) AS new_problems,
    lag(count(problem)) OVER (PARTITION BY process_name ORDER BY run_id) AS previous_rejects
FROM run_history LEFT JOIN logged USING (run_id)
GROUP BY run_id, process_name, run_state
