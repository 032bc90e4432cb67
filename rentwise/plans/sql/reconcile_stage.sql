-- Source orders and lines missing from staging.
SELECT 'order' AS kind, id FROM rent_orders WHERE id NOT IN (SELECT id FROM staged_orders)
UNION ALL
SELECT 'line', id FROM order_lines WHERE id NOT IN (SELECT id FROM staged_lines)
