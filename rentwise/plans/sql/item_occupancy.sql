-- Accepted rentals out per item and day.
WITH p AS (
    SELECT DISTINCT o.id, l.item_id, o.rent_start, o.rent_end
    FROM staged_orders o JOIN staged_lines l ON l.order_id = o.id
    WHERE o.status = 'accepted' AND o.rent_end > o.rent_start
),
d AS (SELECT item_id, CAST(unnest(range(rent_start, rent_end, INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT item_id, day, count(*) AS rentals, count(*) > 1 AS overbooked FROM d GROUP BY 1, 2
