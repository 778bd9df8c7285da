WITH stored AS (
    SELECT source_seq, 1 < row_number() OVER (
        PARTITION BY sale_date, product_code, customer_code, store_code, quantity, unit_price
        ORDER BY batch_no, source_seq) AS repeats
    FROM star_sales
)
SELECT batch_no, count(*) AS staged, count(*) FILTER (NOT valid) AS invalid,
    count(*) FILTER (valid AND repeats IS NULL) AS orphaned, count(repeats) AS loaded,
    count(*) FILTER (repeats) AS repeated, sum(if(valid AND repeats IS NULL, net, 0)) AS orphaned_net,
    sum(if(repeats IS NULL, 0, net)) AS loaded_net, sum(if(repeats, net, 0)) AS repeated_net
FROM sale_rows LEFT JOIN stored USING (source_seq)
GROUP BY ALL
