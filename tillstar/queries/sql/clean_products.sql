SELECT *, count(*) OVER (PARTITION BY batch_no, product_code) > 1 AS key_conflict
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM cleaned_products)
