-- Staged lines whose load-time daily price differs, NULL-safe, from the current catalogue price.
SELECT s.id, s.item_id, s.price_per_day AS staged_price, i.price_per_day AS current_price
FROM staged_lines s JOIN rental_items i ON i.id = s.item_id
WHERE s.price_per_day IS DISTINCT FROM i.price_per_day
