WITH cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, sale_date)::INTEGER AS months_since,
        count(DISTINCT customer_code) AS customers, sum(net) AS net
    FROM (SELECT *, min(sale_date) OVER (PARTITION BY customer_code) AS first_date FROM star_sales)
    GROUP BY ALL
)
SELECT cohort_month, c.months_since, c.customers, opening.customers AS cohort_size,
    c.customers / opening.customers AS retention, c.net
FROM cells c JOIN cells opening USING (cohort_month)
WHERE opening.months_since = 0
