-- Consecutive touch pairs across all order paths.
SELECT a.source AS from_source, b.source AS to_source, count(*) AS transitions, count(DISTINCT a.order_id) AS orders
FROM {order_touches} a JOIN {order_touches} b ON b.order_id = a.order_id AND b.position = a.position + 1
GROUP BY 1, 2
