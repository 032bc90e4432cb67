-- Hours from entry to first decision, per entry month and deciding desk.
WITH d AS (
    SELECT DISTINCT decision_id, order_id, decided_at, decided_by
    FROM status_decisions WHERE order_id IN (SELECT id FROM rent_orders)
),
first AS (
    SELECT order_id, decided_at, decided_by FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY decided_at, decision_id) AS rk FROM d) WHERE rk = 1
),
w AS (
    SELECT strftime(o.created_at, '%Y-%m') AS month, f.decided_by AS desk,
           (epoch_us(f.decided_at) - epoch_us(o.created_at)) / 3600000000.0 AS hours
    FROM rent_orders o JOIN first f ON f.order_id = o.id WHERE o.created_at IS NOT NULL
)
SELECT month, desk, count(*) AS orders, avg(hours) AS avg_hours, max(hours) AS max_hours FROM w GROUP BY 1, 2
