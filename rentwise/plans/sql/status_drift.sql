-- Staged orders whose status differs from the source order's status, as of 2025-06-30.
SELECT s.id, s.order_date, s.status AS staged_status, o.status AS source_status,
       CAST(date_diff('day', s.order_date, DATE '2025-06-30') AS INTEGER) AS days_old,
       s.order_date >= DATE '2025-06-30' - 20 AS in_sync_window
FROM staged_orders s JOIN rent_orders o ON o.id = s.id
WHERE s.status <> o.status
