-- Days with no order between the first and last order dated after 2024-04-01.
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM rent_orders WHERE order_date > DATE '2024-04-01'),
cal AS (SELECT CAST(d AS DATE) AS missing_date FROM b, range(b.lo, b.hi + 1, INTERVAL 1 DAY) t(d) WHERE b.lo IS NOT NULL)
SELECT missing_date FROM cal WHERE missing_date NOT IN (SELECT order_date FROM rent_orders)
