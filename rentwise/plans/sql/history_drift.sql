-- Promoted rows whose order's current status or fact revenue is gone or differs.
SELECT * FROM (
    SELECT h.id, h.order_id, h.item_id, h.status, o.status AS current_status, h.revenue, f.revenue AS current_revenue,
           o.status IS NULL OR o.status <> h.status AS status_drift,
           f.revenue IS NULL OR f.revenue <> h.revenue AS revenue_drift
    FROM revenue_history h
    LEFT JOIN rent_orders o ON o.id = h.order_id
    LEFT JOIN {revenue_fact} f ON f.order_id = h.order_id AND f.item_id = h.item_id)
WHERE status_drift OR revenue_drift
