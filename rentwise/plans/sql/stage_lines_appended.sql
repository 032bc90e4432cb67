-- Unstaged order lines of known items with names of at most 30 characters, with catalogue values.
SELECT l.id, l.order_id, l.item_id, i.item_name, i.country_id, i.price_per_day, i.total_price, i.category_id
FROM order_lines l JOIN rental_items i ON i.id = l.item_id
WHERE l.id NOT IN (SELECT id FROM staged_lines) AND length(i.item_name) <= 30
