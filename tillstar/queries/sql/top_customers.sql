SELECT (row_number() OVER (ORDER BY sum(net) DESC, customer_code))::INTEGER AS rank_no, customer_code,
    customer_name, province, count(*) AS lines, sum(net) AS net, max(sale_date) AS last_sale_date
FROM star_sales JOIN current_customers USING (customer_code)
GROUP BY customer_code, customer_name, province
QUALIFY rank_no <= 100
