WITH slots AS (
    SELECT unnest([1, 2]) AS load_no, clean_table
    FROM (SELECT clean_table FROM dimension_names UNION ALL SELECT unnest(['sales', 'deliveries']))
),
counted AS (
    SELECT load_no, s.clean_table, count(valid) AS staged, count(*) FILTER (NOT valid) AS rejected
    FROM slots s
    LEFT JOIN raw_rows r ON r.clean_table = s.clean_table AND if(batch_no <= 1, 1, 2) = load_no
    GROUP BY ALL
)
SELECT load_no, clean_table AS table_name, staged, rejected,
    CASE WHEN clean_table IN ('sales', 'deliveries') THEN staged - rejected ELSE (
        SELECT count(DISTINCT code) FROM member_rows m
        WHERE m.clean_table = c.clean_table
            AND (if(batch_no <= 1, 1, 2) = load_no OR (c.clean_table = 'carriers' AND load_no = 2))
    ) END AS stored
FROM counted c
