SELECT sale_date, stored_lines, stored_net, coalesce(lines, 0) AS incoming_lines,
    coalesce(net, 0) AS incoming_net, incoming_net - stored_net AS net_change
FROM (
    SELECT sale_date, count(*) AS stored_lines, sum(net) AS stored_net FROM base_sales GROUP BY ALL
)
LEFT JOIN (
    SELECT sale_date, count(*) AS lines, sum(net) AS net
    FROM star_sales WHERE load_no = 2 GROUP BY ALL
) USING (sale_date)
WHERE sale_date IN (SELECT sale_date FROM valid_sales WHERE load_no = 2)
