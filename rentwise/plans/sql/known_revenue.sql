-- Accepted revenue of each of the 60 order dates up to 2025-06-30, as known at the end of that day.
WITH latest AS (
    SELECT order_id, arg_max(status, (decided_at, decision_id)) AS status
    FROM (SELECT DISTINCT ON (decision_id) decision_id, order_id, lower(trim(status)) AS status, decided_at FROM status_decisions)
    WHERE decided_at < DATE '2025-07-01' GROUP BY order_id
),
priced AS (
    SELECT o.order_date, c.promocode, date_diff('day', c.rent_start, c.rent_end) * (
        SELECT arg_max_null(p.price_per_day, (p.valid_from, p.id)) FROM item_prices p
        WHERE p.item_id = l.item_id AND p.valid_from <= CAST(e.entered_at AS DATE)
    ) AS raw
    FROM rent_orders o JOIN latest d ON d.order_id = o.id AND d.status = 'accepted'
    JOIN crm_rent c ON c.id = o.id JOIN order_lines l ON l.order_id = o.id JOIN line_entries e ON e.line_id = l.id
    WHERE e.entered_at < DATE '2025-07-01'
),
earned AS (
    SELECT order_date, sum(raw * CASE right(promocode, 2) WHEN '10' THEN 0.9 WHEN '20' THEN 0.8 WHEN '30' THEN 0.7 ELSE 1.0 END) AS revenue
    FROM priced GROUP BY 1
)
SELECT CAST(day AS DATE) AS order_date, coalesce(revenue, 0) AS known_revenue
FROM range(DATE '2025-05-02', DATE '2025-07-01', INTERVAL 1 DAY) r(day) LEFT JOIN earned ON order_date = day
