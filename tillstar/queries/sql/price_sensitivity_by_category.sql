WITH centred AS (
    SELECT category, product_code, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        unit_price > min(unit_price) OVER product AS repriced
    FROM star_sales WHERE unit_price > 0
    WINDOW product AS (PARTITION BY product_code)
)
SELECT category, count(*) AS lines, count(DISTINCT product_code) AS products,
    CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY ALL
