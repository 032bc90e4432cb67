-- Orders after upserting the whole decision feed: the latest decision wins when newer than updated_at.
WITH latest AS (
    SELECT order_id, lower(trim(status)) AS status, decided_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY decided_at DESC, decision_id DESC) AS rk
        FROM status_decisions) WHERE rk = 1
),
j AS (
    SELECT o.*, l.status AS new_status, l.decided_at,
           l.order_id IS NOT NULL AND (o.updated_at IS NULL OR l.decided_at > o.updated_at) AS newer
    FROM rent_orders o LEFT JOIN latest l ON l.order_id = o.id
)
SELECT id, order_date, CASE WHEN newer THEN new_status ELSE status END AS status, user_id, source_path, created_at,
       CASE WHEN newer THEN decided_at ELSE updated_at END AS updated_at
FROM j
