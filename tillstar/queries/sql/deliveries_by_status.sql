SELECT warehouse_no, status_no, warehouse_name, description AS status_description, sequence_no,
    deliveries, deliveries / sum(deliveries) OVER (PARTITION BY warehouse_no) AS share
FROM (SELECT warehouse_no, status_no, count(*) AS deliveries FROM star_deliveries GROUP BY ALL)
LEFT JOIN numbered_warehouses USING (warehouse_no)
LEFT JOIN numbered_statuses USING (status_no)
