-- Accepted rentals with the most rentals of their item that are out on one date.
WITH p AS (
    SELECT DISTINCT o.id AS order_id, l.item_id, o.rent_start, o.rent_end
    FROM staged_orders o JOIN staged_lines l ON l.order_id = o.id
    WHERE o.status = 'accepted' AND o.rent_end > o.rent_start
),
d AS (SELECT item_id, unnest(range(rent_start, rent_end, INTERVAL 1 DAY)) AS day FROM p),
n AS (SELECT item_id, day, count(*) AS rentals FROM d GROUP BY 1, 2)
SELECT order_id, item_id, rent_start, rent_end, (SELECT max(rentals) FROM n WHERE n.item_id = p.item_id) AS animals_needed
FROM p
