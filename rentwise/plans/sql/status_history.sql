-- Status intervals per order: pending from entry to the first decision, then one interval per decision.
WITH d AS (
    SELECT DISTINCT decision_id, order_id, lower(trim(status)) AS status, decided_at
    FROM status_decisions WHERE order_id IN (SELECT id FROM rent_orders)
),
steps AS (
    SELECT order_id, status, decided_at AS valid_from,
           lead(decided_at) OVER (PARTITION BY order_id ORDER BY decided_at, decision_id) AS valid_to
    FROM d
),
pending AS (
    SELECT o.id AS order_id, 'pending' AS status, coalesce(o.created_at, CAST(o.order_date AS TIMESTAMP)) AS valid_from,
           (SELECT min(decided_at) FROM d WHERE d.order_id = o.id) AS valid_to
    FROM rent_orders o
)
SELECT order_id, status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT * FROM pending UNION ALL SELECT * FROM steps)
