WITH costed AS (
    SELECT s.source_seq, s.sale_month, s.brand, s.net, s.quantity,
        s.cost_price::DECIMAL(38, 2) AS cost_now,
        coalesce(
            last(p.cost_price ORDER BY p.batch_no, p.row_no) FILTER (p.batch_no <= s.batch_no),
            first(p.cost_price ORDER BY p.batch_no, p.row_no))::DECIMAL(38, 2) AS cost_then
    FROM star_sales s JOIN cleaned_products p USING (product_code)
    GROUP BY ALL
)
SELECT sale_month, brand, sum(net) AS net, sum(net - quantity * cost_then) AS margin_then,
    sum(net - quantity * cost_now) AS margin_now,
    count(*) FILTER (cost_then <> cost_now) AS repriced_lines
FROM costed GROUP BY ALL
