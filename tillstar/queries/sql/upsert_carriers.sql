-- Left open: carrier_id, first_id
SELECT carrier_no, coalesce(max(carrier_name) FILTER (batch_no > 1), max(carrier_name)) AS carrier_name,
    'Estándar' AS service_type, true AS active,
    CASE WHEN min(batch_no) > 1 THEN 'inserted'
        WHEN max(batch_no) > 1 THEN 'updated'
        ELSE 'untouched' END AS action
FROM carrier_mentions GROUP BY carrier_no
