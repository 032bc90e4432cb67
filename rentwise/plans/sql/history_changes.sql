-- Pairs of order and item whose promoted history is missing, repeated or out of date, with the right values.
WITH target AS (
    SELECT f.order_id, f.item_id, f.order_date, coalesce(o.status, f.status) AS status, f.revenue
    FROM {revenue_fact} f LEFT JOIN rent_orders o ON o.id = f.order_id
    WHERE coalesce(o.status, f.status) <> 'pending' AND f.item_id IS NOT NULL AND f.user_id IS NOT NULL
      AND f.revenue_raw IS NOT NULL AND f.revenue IS NOT NULL AND f.first_source IS NOT NULL AND f.last_source IS NOT NULL
)
SELECT t.order_id, t.item_id,
       CASE WHEN EXISTS (SELECT 1 FROM revenue_history h WHERE h.order_id = t.order_id AND h.item_id = t.item_id)
            THEN 'update' ELSE 'insert' END AS action,
       t.order_date, t.status, t.revenue
FROM target t
WHERE (SELECT count(*) FROM revenue_history h WHERE h.order_id = t.order_id AND h.item_id = t.item_id) <> 1
   OR NOT EXISTS (
      SELECT 1 FROM revenue_history h
      WHERE h.order_id = t.order_id AND h.item_id = t.item_id
        AND h.order_date = t.order_date AND h.status = t.status AND h.revenue = t.revenue)
