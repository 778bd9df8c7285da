-- Left open: predicted_category
SELECT DISTINCT ON (code) code AS product_code,
    nullif(upper(trim(category, ' ')), '') AS given_category
FROM (SELECT *, upper(trim(product_code, ' ')) AS code FROM product_feed)
WHERE code <> '' AND trim(description, ' ') <> ''
    AND code NOT IN (SELECT product_code FROM cleaned_products WHERE batch_no <= 1)
ORDER BY batch_no DESC, row_no DESC
