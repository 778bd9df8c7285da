-- Left open: p50, p90, p99
SELECT store_code, count(*) AS lines FROM valid_sales GROUP BY ALL
