WITH grid AS (
    SELECT warehouse_no, unnest(generate_series(
        min(ship_date), (SELECT max(ship_date) FROM star_deliveries), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM star_deliveries GROUP BY warehouse_no
)
SELECT warehouse_no, snapshot_date, count(*) FILTER (ship_date = snapshot_date) AS shipped,
    count(*) FILTER (delivery_date = snapshot_date) AS delivered,
    count(*) FILTER (delivery_date IS NULL OR delivery_date > snapshot_date) AS open_parcels,
    count(*) FILTER ((delivery_date IS NULL OR delivery_date > snapshot_date)
        AND estimated_date < snapshot_date) AS overdue
FROM grid JOIN star_deliveries USING (warehouse_no)
WHERE ship_date <= snapshot_date
GROUP BY warehouse_no, snapshot_date
