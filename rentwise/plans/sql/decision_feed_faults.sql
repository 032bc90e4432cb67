-- Per order in the decision feed: repeats, odd status text, conflicts, unknown order; faulty orders only.
WITH p AS (
    SELECT order_id,
           count(*) - count(DISTINCT decision_id) AS repeated,
           sum(CASE WHEN status IN ('accepted', 'rejected') THEN 0 ELSE 1 END) AS odd_status,
           bool_or(lower(trim(status)) = 'accepted') AND bool_or(lower(trim(status)) = 'rejected') AS conflicting
    FROM status_decisions GROUP BY order_id
)
SELECT p.order_id, CAST(repeated AS BIGINT) AS repeated, CAST(odd_status AS BIGINT) AS odd_status, conflicting,
       o.id IS NULL AS unknown_order
FROM p LEFT JOIN rent_orders o ON o.id = p.order_id
WHERE repeated > 0 OR odd_status > 0 OR conflicting OR o.id IS NULL
