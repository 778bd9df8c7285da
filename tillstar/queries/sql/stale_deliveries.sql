WITH latest AS (
    SELECT DISTINCT ON (delivery_code) delivery_code, coalesce(status_no, -1) AS latest_status_no,
        if(arrives_in_calendar, delivery_date, NULL) AS latest_delivery_date,
        d.batch_no AS latest_batch,
        (ships_in_calendar AND sale_ref IN (SELECT source_seq FROM star_sales)) IS true AS loads
    FROM valid_deliveries d LEFT JOIN numbered_statuses ON status_no = cited_status
    ORDER BY d.batch_no DESC, d.row_no DESC
)
SELECT delivery_code, if(loads, 'updated', 'removed') AS change, status_no, latest_status_no,
    delivery_date, latest_delivery_date, latest_batch
FROM star_deliveries JOIN latest USING (delivery_code)
WHERE NOT loads OR status_no <> latest_status_no OR delivery_date IS DISTINCT FROM latest_delivery_date
