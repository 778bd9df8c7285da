WITH parcels AS (
    SELECT source_seq, count(*) AS parcels
    FROM (
        SELECT DISTINCT ON (delivery_code) source_seq
        FROM loadable_deliveries SEMI JOIN reprocessed_sales USING (source_seq)
        ORDER BY batch_no, row_no
    )
    GROUP BY ALL
),
ever_stored AS (
    SELECT *, source_seq IN (SELECT source_seq FROM reprocessed_sales) AS remains
    FROM (SELECT * FROM base_sales UNION SELECT * FROM reprocessed_sales)
)
SELECT sale_month, count(*) FILTER (remains AND load_no = 1) AS kept,
    count(*) FILTER (NOT remains) AS deleted, count(*) FILTER (load_no = 2) AS inserted,
    sum(if(remains, net, 0)) AS net, coalesce(sum(parcels), 0)::BIGINT AS deliveries
FROM ever_stored LEFT JOIN parcels USING (source_seq)
GROUP BY ALL
