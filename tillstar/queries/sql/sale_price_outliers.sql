SELECT source_seq, product_code, unit_price, median_price,
    CASE WHEN unit_price > 3 * median_price::DECIMAL(38, 2) THEN 'high'
        WHEN 3 * unit_price::DECIMAL(38, 2) < median_price THEN 'low' END AS direction
FROM valid_sales
JOIN (
    SELECT product_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM valid_sales GROUP BY product_code HAVING count(*) >= 5
) USING (product_code)
WHERE direction IS NOT NULL
