-- Highest order, customer and line ids in use.
SELECT (SELECT max(id) FROM rent_orders) AS max_order_id, (SELECT max(user_id) FROM rent_orders) AS max_user_id,
       (SELECT max(id) FROM order_lines) AS max_line_id
