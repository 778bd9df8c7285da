SELECT delivery_code, count(DISTINCT row_no) AS reports,
    first(cited_status ORDER BY batch_no, row_no) AS first_status,
    last(cited_status ORDER BY batch_no, row_no) AS last_status, max(batch_no) AS last_batch,
    min(ship_date) AS ship_date,
    last(delivery_date ORDER BY batch_no, row_no) FILTER (delivery_date IS NOT NULL) AS delivery_date
FROM valid_deliveries GROUP BY delivery_code
