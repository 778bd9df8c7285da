WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT ON (product_code, batch_no) * FROM cleaned_products ORDER BY row_no DESC)
    QUALIFY [cost_price, list_price] IS DISTINCT FROM
        lag([cost_price, list_price]) OVER (PARTITION BY product_code ORDER BY batch_no)
)
SELECT product_code, (row_number() OVER batches)::INTEGER AS version_no, cost_price, list_price,
    batch_no AS from_batch, lead(batch_no) OVER batches AS to_batch
FROM changes
WINDOW batches AS (PARTITION BY product_code ORDER BY batch_no)
