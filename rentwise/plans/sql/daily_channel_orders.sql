-- Orders and distinct customers per order date and last-touch channel over all source orders.
SELECT o.order_date, a.last_source, count(*) AS orders, count(DISTINCT o.user_id) AS users
FROM rent_orders o JOIN {order_attribution} a ON a.id = o.id
GROUP BY 1, 2
