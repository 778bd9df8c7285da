SELECT * EXCLUDE (whole),
    CASE WHEN (cumulative_net - net) * 100 < whole * 80 THEN 'A'
        WHEN (cumulative_net - net) * 100 < whole * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS rank_no, sum(net) OVER ranking AS cumulative_net,
        sum(net) OVER () AS whole
    FROM (SELECT product_code, sum(net) AS net FROM valid_sales GROUP BY ALL)
    WINDOW ranking AS (ORDER BY net DESC, product_code)
)
