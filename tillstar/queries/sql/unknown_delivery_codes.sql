SELECT key_kind, code, count(*) AS reports, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (
    SELECT 'carrier' AS key_kind, carrier_code AS code, batch_no
    FROM valid_deliveries ANTI JOIN carriers ON carrier_no = cited_carrier AND carrier_no >= 0
    UNION ALL SELECT 'warehouse', warehouse_code, batch_no
    FROM valid_deliveries ANTI JOIN numbered_warehouses ON warehouse_no = cited_warehouse
    UNION ALL SELECT 'status', status_code, batch_no
    FROM valid_deliveries ANTI JOIN numbered_statuses ON status_no = cited_status
)
GROUP BY ALL
