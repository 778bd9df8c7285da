WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_code) AS support FROM basket_contents)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets,
    count(*) / a.support AS confidence,
    count(*) / a.support / (b.support / (SELECT max(basket) FROM held)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.support, b.support
HAVING count(*) >= 5
