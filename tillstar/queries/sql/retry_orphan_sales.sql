WITH arrivals AS (SELECT clean_table, code, min(batch_no) AS arrived FROM member_rows GROUP BY ALL)
SELECT source_seq, batch_no,
    CASE WHEN p.arrived IS NULL OR p.arrived > batch_no THEN 'product'
        WHEN c.arrived IS NULL OR c.arrived > batch_no THEN 'customer'
        WHEN s.arrived IS NULL OR s.arrived > batch_no THEN 'store' END AS first_missing,
    CASE WHEN p.arrived IS NOT NULL AND c.arrived IS NOT NULL AND s.arrived IS NOT NULL
        THEN greatest(p.arrived, c.arrived, s.arrived) END AS loaded_batch,
    net
FROM valid_sales
LEFT JOIN arrivals p ON p.clean_table = 'products' AND p.code = product_code
LEFT JOIN arrivals c ON c.clean_table = 'customers' AND c.code = customer_code
LEFT JOIN arrivals s ON s.clean_table = 'stores' AND s.code = store_code
WHERE in_calendar AND first_missing IS NOT NULL
