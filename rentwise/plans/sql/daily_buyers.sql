-- Exact distinct customers and orders per day (the approximate job must stay within 5% of buyers).
SELECT order_date, count(DISTINCT user_id) AS buyers, count(*) AS orders FROM rent_orders GROUP BY 1
