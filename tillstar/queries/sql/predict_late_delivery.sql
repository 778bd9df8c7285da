-- Left open: late_probability
SELECT delivery_code, delivery_date > estimated_date AS is_late
FROM star_deliveries WHERE year(ship_date) >= 2025
