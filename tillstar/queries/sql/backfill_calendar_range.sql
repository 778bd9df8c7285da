WITH loads (load_no, first_year, last_year) AS (VALUES (1, 2020, 2024), (2, 2019, 2031)),
stored_sales AS (
    SELECT loads.*, source_seq, sale_month, net
    FROM valid_sales
    SEMI JOIN current_products USING (product_code)
    SEMI JOIN current_customers USING (customer_code)
    SEMI JOIN current_stores USING (store_code)
    JOIN loads ON year(sale_date) BETWEEN first_year AND last_year
),
stored_deliveries AS (
    SELECT DISTINCT ON (delivery_code) s.load_no AS first_load, sale_month AS month_of_sale,
        year(delivery_date) BETWEEN first_year AND last_year AS is_dated
    FROM valid_deliveries d JOIN stored_sales s ON source_seq = sale_ref
    WHERE year(ship_date) BETWEEN first_year AND last_year
    ORDER BY s.load_no, batch_no, row_no
)
SELECT load_no, sale_month, lines, net, count(first_load) AS deliveries,
    count(*) FILTER (is_dated) AS dated
FROM (SELECT load_no, sale_month, count(*) AS lines, sum(net) AS net FROM stored_sales GROUP BY ALL)
LEFT JOIN stored_deliveries ON month_of_sale = sale_month AND first_load <= load_no
GROUP BY ALL
