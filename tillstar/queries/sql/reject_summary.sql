SELECT source_table, reason, count(*) AS rejects
FROM reject_history
WHERE run_id = (SELECT max(run_id) FROM run_history)
GROUP BY ALL
