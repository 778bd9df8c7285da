WITH grid AS (
    SELECT category, unnest((
        SELECT generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH)
        FROM star_sales
    )) AS first_day
    FROM (SELECT DISTINCT category FROM star_sales)
),
monthly AS (
    SELECT g.category, first_day, coalesce(sum(net), 0) AS net
    FROM grid g
    LEFT JOIN star_sales s ON s.category = g.category AND date_trunc('month', sale_date) = first_day
    GROUP BY ALL
)
SELECT m.category, strftime(m.first_day, '%Y-%m') AS sale_month, m.net,
    sum(m.net) OVER (PARTITION BY m.category, year(m.first_day) ORDER BY m.first_day) AS net_ytd,
    p.net AS prior_net, m.net::DOUBLE / nullif(p.net, 0)::DOUBLE - 1 AS growth
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.first_day + INTERVAL 1 YEAR = m.first_day
