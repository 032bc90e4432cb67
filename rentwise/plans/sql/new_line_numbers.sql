-- Unstaged lines numbered after the highest staged line id, in (order_id, item_id, id) order.
SELECT (SELECT coalesce(max(id), 0) FROM staged_lines) + row_number() OVER (ORDER BY order_id, item_id, id) AS new_id,
       id, order_id, item_id
FROM order_lines WHERE id NOT IN (SELECT id FROM staged_lines)
