SELECT feed_name, batch_no, count(*) AS row_count, row_count - count(DISTINCT n) AS resent_rows,
    min(n) AS first_position, max(n) AS last_position,
    max(n) - min(n) + 1 - count(DISTINCT n) AS skipped_positions,
    greatest(0, min(n) - 1 - coalesce(max(max(n)) OVER (
        PARTITION BY feed_name ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)) AS gap_before
FROM (
    SELECT 'sales_feed' AS feed_name, batch_no, source_seq AS n FROM sales_feed
    UNION ALL SELECT 'delivery_feed', batch_no, row_no FROM delivery_feed
    UNION ALL SELECT 'customer_feed', batch_no, row_no FROM customer_feed
    UNION ALL SELECT 'product_feed', batch_no, row_no FROM product_feed
    UNION ALL SELECT 'store_feed', batch_no, row_no FROM store_feed
    UNION ALL SELECT 'warehouse_feed', batch_no, row_no FROM warehouse_feed
    UNION ALL SELECT 'status_feed', batch_no, row_no FROM status_feed
)
GROUP BY feed_name, batch_no
