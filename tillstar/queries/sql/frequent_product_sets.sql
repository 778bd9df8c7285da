-- Each step holds the occurrences of the frequent sets of one size.
WITH twos AS (
    SELECT basket, x.product_code AS a, y.product_code AS b
    FROM basket_contents x JOIN basket_contents y USING (basket) WHERE a < b
    QUALIFY count(*) OVER (PARTITION BY a, b) >= 5
),
threes AS (
    SELECT basket, a, x.b, y.b AS c FROM twos x JOIN twos y USING (basket, a) WHERE x.b < y.b
    QUALIFY count(*) OVER (PARTITION BY a, x.b, y.b) >= 5
),
fours AS (
    SELECT a, b, x.c, y.c AS d FROM threes x JOIN threes y USING (basket, a, b) WHERE x.c < y.c
    QUALIFY count(*) OVER (PARTITION BY a, b, x.c, y.c) >= 5
)
SELECT product_codes, len(product_codes)::INTEGER AS set_size, count(*) AS baskets
FROM (
    SELECT [a, b] AS product_codes FROM twos
    UNION ALL SELECT [a, b, c] FROM threes
    UNION ALL SELECT [a, b, c, d] FROM fours
)
GROUP BY ALL
