-- Non-pending hot rows absent from a history of finalised rows dated on or before 2025-06-30 minus 21 days.
SELECT * FROM {hot_window} h
WHERE h.status <> 'pending'
  AND NOT EXISTS (
      SELECT 1 FROM {finalised_revenue} f
      WHERE f.order_date <= DATE '2025-06-30' - 21 AND f.order_id = h.order_id AND f.item_id = h.item_id)
