WITH readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(written, ' *\d\d/\d\d/\d{4} *') AND written NOT LIKE '%/0000%'
            THEN try_strptime(trim(written), '%d/%m/%Y')::DATE END AS day_first
    FROM (
        SELECT 'sale_date' AS field_name, sale_date AS written, sold_on AS iso FROM sale_rows
        UNION ALL SELECT 'ship_date', ship_date, shipped_on FROM delivery_rows
        UNION ALL SELECT 'delivery_date', delivery_date, delivered_on FROM delivery_rows
    )
)
SELECT field_name,
    CASE WHEN coalesce(trim(written, ' '), '') = '' THEN 'blank'
        WHEN iso IS NOT NULL THEN 'iso'
        WHEN day_first IS NOT NULL THEN 'day_first'
        ELSE 'unreadable' END AS outcome,
    coalesce(iso, day_first) AS parsed_date, count(*) AS row_count
FROM readings GROUP BY ALL
