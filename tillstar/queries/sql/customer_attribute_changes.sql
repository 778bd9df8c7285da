WITH last_rows AS (
    SELECT DISTINCT ON (customer_code, batch_no <= 1) *
    FROM cleaned_customers ORDER BY batch_no DESC, row_no DESC
),
attributes AS (
    SELECT * FROM last_rows
    UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (
        customer_name, phone, email, address, locality, province, postal_code))
)
SELECT customer_code, attribute_name, o.value AS old_value, n.value AS new_value
FROM attributes o JOIN attributes n USING (customer_code, attribute_name)
WHERE o.batch_no <= 1 AND n.batch_no > 1 AND o.value IS DISTINCT FROM n.value
