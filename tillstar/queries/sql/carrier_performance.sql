SELECT d.carrier_no, strftime(ship_date, '%Y-%m') AS ship_month, carrier_name, count(*) AS deliveries,
    count(delivery_date) AS dated, avg(delivery_date - ship_date) AS mean_transit_days,
    avg((delivery_date <= estimated_date)::INTEGER) AS on_time_share
FROM star_deliveries d LEFT JOIN carriers c ON c.carrier_no = d.carrier_no AND c.carrier_no >= 0
GROUP BY ALL
