-- Stale pending orders (dated before 2025-06-29) take their latest decision made before 2025-07-01.
WITH d AS (
    SELECT DISTINCT decision_id, order_id, lower(trim(status)) AS status, decided_at
    FROM status_decisions WHERE decided_at < TIMESTAMP '2025-07-01 00:00:00'
),
latest AS (
    SELECT order_id, status, decided_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY decided_at DESC,
                                     CASE WHEN status = 'rejected' THEN 0 ELSE 1 END) AS rk
        FROM d) WHERE rk = 1
)
SELECT o.id, o.order_date,
       CASE WHEN o.status = 'pending' AND o.order_date < DATE '2025-06-29' AND l.order_id IS NOT NULL THEN l.status ELSE o.status END AS status,
       o.user_id, o.source_path, o.created_at,
       CASE WHEN o.status = 'pending' AND o.order_date < DATE '2025-06-29' AND l.order_id IS NOT NULL THEN l.decided_at ELSE o.updated_at END AS updated_at
FROM rent_orders o LEFT JOIN latest l ON l.order_id = o.id
