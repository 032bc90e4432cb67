-- Order outcomes and accepted revenue by number of touches.
WITH paid AS (SELECT order_id, sum(revenue) AS revenue FROM {revenue_fact} WHERE status = 'accepted' GROUP BY 1)
SELECT a.touches, count(*) AS orders, sum(CASE WHEN o.status = 'accepted' THEN 1 ELSE 0 END) AS accepted,
       CASE WHEN sum(CASE WHEN o.status IN ('accepted', 'rejected') THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN o.status = 'accepted' THEN 1 ELSE 0 END)
                 / sum(CASE WHEN o.status IN ('accepted', 'rejected') THEN 1 ELSE 0 END) END AS acceptance_rate,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(38, 3)) AS revenue
FROM rent_orders o JOIN {order_attribution} a ON a.id = o.id LEFT JOIN paid p ON p.order_id = o.id
GROUP BY 1
