SELECT feed_name, drop_no, file_no, record_no, field_values
FROM data_records
SEMI JOIN (
    SELECT feed_name, max(drop_no) AS drop_no
    FROM csv_files
    WHERE headers IS NOT NULL AND drop_no NOT IN (SELECT drop_no FROM csv_files WHERE missing <> [])
    GROUP BY ALL
) USING (feed_name, drop_no)
