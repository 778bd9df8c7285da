WITH parcels AS (
    SELECT source_seq, count(*) AS parcels, bool_or(lower(description) LIKE '%devuelt%') AS returned
    FROM star_deliveries LEFT JOIN numbered_statuses USING (status_no) GROUP BY ALL
)
SELECT category, store_type, count(*) AS lines, sum(net) AS net, count(parcels) AS shipped_lines,
    sum(if(parcels > 0, net, 0)) AS shipped_net, count(*) FILTER (returned) AS returned_lines,
    sum(if(returned, net, 0)) AS returned_net, coalesce(sum(parcels), 0)::BIGINT AS deliveries
FROM star_sales LEFT JOIN parcels USING (source_seq)
GROUP BY ALL
