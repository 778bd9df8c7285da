SELECT (row_number() OVER (ORDER BY count(*) DESC, source_table, reason))::INTEGER AS rank_no,
    source_table, reason, count(*) AS rejects
FROM reject_history
WHERE run_id = (SELECT max(run_id) FROM run_history)
GROUP BY source_table, reason
QUALIFY rank_no <= 5
