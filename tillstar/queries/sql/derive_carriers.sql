SELECT DISTINCT ON (carrier_no) carrier_no, carrier_name, 'Estándar' AS service_type, true AS active,
    batch_no AS first_batch
FROM carrier_mentions
ORDER BY batch_no, carrier_name DESC
