-- Left open: churn_probability
SELECT customer_code, max(sale_date) FILTER (year(sale_date) < 2025) AS last_sale_date,
    bool_and(year(sale_date) <> 2025) AS churned
FROM star_sales GROUP BY ALL HAVING min(year(sale_date)) < 2025
