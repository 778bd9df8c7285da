SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY net DESC, product_code))::INTEGER AS rank_no,
    product_code, description, brand, units, net,
    (net - units * cost_price::DECIMAL(38, 2))::DECIMAL(38, 2) AS margin
FROM (SELECT product_code, sum(quantity)::BIGINT AS units, sum(net) AS net FROM star_sales GROUP BY ALL)
JOIN current_products USING (product_code)
QUALIFY rank_no <= 10
