SELECT drop_no, feed_name, file_no, missing AS missing_headers,
    list_filter(names, lambda name: NOT list_contains(coalesce(headers, []), name)) AS extra_headers,
    headers IS NOT NULL AND missing = [] AS accepted, coalesce(records, 0) AS data_records,
    coalesce(too_short, 0) AS short_records, coalesce(too_long, 0) AS long_records
FROM csv_files
LEFT JOIN (
    SELECT drop_no, feed_name, file_no, count(*) AS records,
        count(*) FILTER (len(fields) < len(names)) AS too_short,
        count(*) FILTER (len(fields) > len(names)) AS too_long
    FROM data_records GROUP BY ALL
) USING (drop_no, feed_name, file_no)
