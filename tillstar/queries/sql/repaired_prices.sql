SELECT batch_no, row_no, upper(trim(product_code, ' ')) AS product_code, column_name, raw_value,
    CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'blank'
        WHEN amount IS NULL THEN 'unreadable'
        WHEN amount < 0 THEN 'negative' END AS defect
FROM (
    SELECT *, unnest(['cost_price', 'list_price']) AS column_name,
        unnest([cost_price, list_price]) AS raw_value, unnest([cost, price]) AS amount
    FROM product_rows WHERE valid
)
WHERE defect IS NOT NULL
