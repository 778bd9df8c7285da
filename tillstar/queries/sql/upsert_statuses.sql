-- Left open: status_id, first_id
SELECT status_code, now.description, now.status_type, now.sequence_no, now.is_final,
    CASE WHEN before.description IS NULL THEN 'inserted'
        WHEN now.batch_no <= 1 THEN 'untouched'
        WHEN now.description = before.description THEN 'unchanged'
        ELSE 'updated' END AS action
FROM current_statuses now
LEFT JOIN (
    SELECT DISTINCT ON (status_code) * FROM cleaned_statuses
    WHERE batch_no <= 1 ORDER BY batch_no DESC, row_no DESC
) before USING (status_code)
