-- Left open: delivery_id
WITH latest AS (
    SELECT DISTINCT ON (delivery_code, batch_no) * FROM loadable_deliveries ORDER BY row_no DESC
),
compared AS (
    SELECT *, lag(batch_no) OVER earlier IS NOT NULL AND (status_no <> lag(status_no) OVER earlier
        OR delivery_date_key IS DISTINCT FROM lag(delivery_date_key) OVER earlier) AS changes
    FROM latest WINDOW earlier AS (PARTITION BY delivery_code ORDER BY batch_no)
)
SELECT delivery_code, first(source_seq ORDER BY batch_no) AS source_seq,
    first(ship_date_key ORDER BY batch_no) AS ship_date_key,
    last(delivery_date_key ORDER BY batch_no) AS delivery_date_key,
    last(status_no ORDER BY batch_no) AS status_no, min(batch_no) AS inserted_batch,
    max(batch_no) FILTER (changes) AS updated_batch
FROM compared GROUP BY delivery_code
