WITH RECURSIVE contacts AS (
    SELECT customer_code, kind, contact
    FROM current_customers UNPIVOT (contact FOR kind IN (phone, email))
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
links AS (
    SELECT a.customer_code AS one, b.customer_code AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
),
reach AS (
    SELECT customer_code, customer_code AS reached FROM current_customers
    UNION
    SELECT customer_code, other FROM reach JOIN links ON one = reached
)
SELECT customer_code, min(reached) AS cluster_code, count(*) AS cluster_size FROM reach GROUP BY ALL
