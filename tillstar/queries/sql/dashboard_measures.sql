WITH parcels AS (
    SELECT source_seq, count(*) AS parcels, count(delivery_date) AS dated_parcels,
        sum(delivery_date - ship_date) AS transit_days,
        count(*) FILTER (delivery_date <= estimated_date) AS on_time,
        count(*) FILTER (lower(description) LIKE '%devuelt%') AS returned
    FROM star_deliveries LEFT JOIN numbered_statuses USING (status_no) GROUP BY ALL
),
sliced AS (
    SELECT *, quantity * cost_price::DECIMAL(38, 2) AS line_cost,
        unnest(['total', 'year', 'month', 'category', 'brand', 'store_type', 'store_province'])
            AS slicer,
        unnest(['all', sale_month[:4], sale_month, category, brand, store_type, store_province])
            AS slice
    FROM star_sales LEFT JOIN parcels USING (source_seq)
)
SELECT slicer, slice, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(net) AS net,
    sum(vat_amount) AS vat, sum(line_cost) AS cost, count(DISTINCT customer_code) AS customers,
    sum(net) + sum(vat_amount) AS gross, sum(net) - sum(line_cost) AS margin,
    (sum(net) - sum(line_cost))::DOUBLE / nullif(sum(net), 0)::DOUBLE AS margin_share,
    sum(net)::DOUBLE / count(*) AS net_per_line, coalesce(sum(parcels), 0)::BIGINT AS deliveries,
    coalesce(sum(dated_parcels), 0)::BIGINT AS dated,
    sum(transit_days) / nullif(sum(dated_parcels), 0) AS mean_transit_days,
    sum(on_time) / nullif(sum(dated_parcels), 0) AS on_time_share,
    sum(returned) / sum(parcels) AS returned_share
FROM sliced GROUP BY slicer, slice
