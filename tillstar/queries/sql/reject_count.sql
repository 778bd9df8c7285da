SELECT run_id, count(reject_id) AS rejects
FROM run_history LEFT JOIN reject_history USING (run_id)
GROUP BY ALL
