-- One row per (order_id, item_id): the smallest line id and the number of lines.
SELECT min(id) AS id, order_id, item_id, count(*) AS line_count FROM order_lines GROUP BY order_id, item_id
