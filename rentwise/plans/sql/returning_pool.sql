-- Customers with any order dated before 2025-06-30 minus 24 days.
SELECT DISTINCT user_id FROM rent_orders WHERE user_id IS NOT NULL AND order_date < DATE '2025-06-30' - 24
