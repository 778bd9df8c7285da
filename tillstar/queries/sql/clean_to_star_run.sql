SELECT dimension AS table_name,
    count(DISTINCT code) + (dimension IN ('dim_status', 'dim_warehouse', 'dim_carrier'))::INTEGER
        AS row_count,
    0::BIGINT AS rejected, NULL::DECIMAL(38, 2) AS net, NULL::DECIMAL(38, 2) AS vat
FROM dimension_names LEFT JOIN member_rows USING (dimension) GROUP BY dimension
UNION ALL SELECT 'dim_date', DATE '2030-12-31' - DATE '2020-01-01' + 1, 0, NULL, NULL
UNION ALL
SELECT 'fact_sales', count(*), (SELECT count(*) FROM valid_sales) - count(*), coalesce(sum(net), 0),
    coalesce(sum(vat_amount), 0)
FROM star_sales
UNION ALL
SELECT 'fact_deliveries', (SELECT count(*) FROM star_deliveries),
    (SELECT count(*) FROM valid_deliveries) - count(delivery_date), NULL, NULL
FROM loadable_deliveries
