SELECT group_level, group_name, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    count(DISTINCT customer_code) AS customers
FROM (
    SELECT *, unnest(['store', 'store_type', 'province']) AS group_level,
        unnest([store_code, store_type, store_province]) AS group_name
    FROM star_sales
)
GROUP BY ALL
