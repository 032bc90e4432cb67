-- Active revenue after one daily update for 2025-06-30: new orders and lines appended to staging,
-- statuses synced for orders dated on or after 2025-06-10, the fact rebuilt from the result.
WITH loaded_orders AS (
    SELECT * FROM staged_orders UNION ALL SELECT * FROM {stage_orders_appended}
),
synced_orders AS (
    SELECT s.id, s.order_date,
           CASE WHEN s.order_date >= DATE '2025-06-30' - 20 AND o.id IS NOT NULL THEN o.status ELSE s.status END AS status,
           s.user_id, s.source_path, s.rent_start, s.rent_end, s.rent_days, s.promocode
    FROM loaded_orders s LEFT JOIN rent_orders o ON o.id = s.id
),
loaded_lines AS (
    SELECT * FROM staged_lines UNION ALL SELECT * FROM {stage_lines_appended}
)
SELECT * FROM {active_revenue|staged_orders:synced_orders,staged_lines:loaded_lines}
