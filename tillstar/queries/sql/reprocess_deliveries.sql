-- Left open: delivery_id
SELECT DISTINCT delivery_code, d.source_seq, d.ship_date_key, d.delivery_date_key, d.carrier_no,
    d.warehouse_no, d.status_no, d.customer_code, d.store_code, before.status_no AS previous_status_no
FROM loadable_deliveries d
LEFT JOIN star_deliveries before USING (delivery_code)
WHERE d.row_no IN (
    SELECT DISTINCT ON (delivery_code) row_no FROM valid_deliveries ORDER BY batch_no DESC, row_no DESC
)
