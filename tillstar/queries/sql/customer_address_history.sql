WITH changes AS (
    SELECT *, [address, locality, province, postal_code] AS place
    FROM (
        SELECT DISTINCT ON (customer_code, batch_no) * FROM cleaned_customers ORDER BY row_no DESC
    )
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_code ORDER BY batch_no)
)
SELECT customer_code, (row_number() OVER batches)::INTEGER AS version_no, address, locality,
    province, postal_code, batch_no AS from_batch, lead(batch_no) OVER batches AS to_batch
FROM changes
WINDOW batches AS (PARTITION BY customer_code ORDER BY batch_no)
