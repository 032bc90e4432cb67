-- Staged orders dated on or after 2025-06-30 minus 20 days take the source status; all else unchanged.
SELECT s.id, s.order_date,
       CASE WHEN s.order_date >= DATE '2025-06-30' - 20 AND o.id IS NOT NULL THEN o.status ELSE s.status END AS status,
       s.user_id, s.source_path, s.rent_start, s.rent_end, s.rent_days, s.promocode
FROM staged_orders s LEFT JOIN rent_orders o ON o.id = s.id
