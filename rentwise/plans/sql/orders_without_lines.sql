-- Orders no order line references.
SELECT id AS order_id FROM rent_orders WHERE id NOT IN (SELECT order_id FROM order_lines)
