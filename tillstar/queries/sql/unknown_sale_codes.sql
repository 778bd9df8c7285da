WITH cited AS (
    SELECT *, unnest(['product', 'customer', 'store']) AS key_kind,
        unnest([product_code, customer_code, store_code]) AS code
    FROM valid_sales
),
in_vain AS (
    SELECT *, in_calendar AND count(*) OVER (PARTITION BY source_seq) = 1 AS releasable
    FROM cited c ANTI JOIN member_rows m ON dimension = 'dim_' || key_kind AND m.code = c.code
)
SELECT key_kind, code, count(*) AS lines, sum(net) AS net,
    count(*) FILTER (releasable) AS releasable_lines, sum(if(releasable, net, 0)) AS releasable_net,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM in_vain GROUP BY ALL
