-- Per customer: first and last order, counts by outcome and accepted net revenue.
WITH c AS (
    SELECT user_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS orders,
           sum(CASE WHEN status = 'accepted' THEN 1 ELSE 0 END) AS accepted_orders,
           sum(CASE WHEN status = 'rejected' THEN 1 ELSE 0 END) AS rejected_orders
    FROM rent_orders WHERE user_id IS NOT NULL GROUP BY 1
),
s AS (
    SELECT user_id, sum(revenue) AS revenue, count(DISTINCT CASE WHEN revenue IS NOT NULL THEN order_id END) AS paid
    FROM {revenue_fact} WHERE status = 'accepted' AND user_id IS NOT NULL GROUP BY 1
)
SELECT c.*, CAST(coalesce(s.revenue, 0) AS DECIMAL(38, 3)) AS revenue,
       CASE WHEN s.paid > 0 THEN CAST(coalesce(s.revenue, 0) AS DOUBLE) / s.paid END AS avg_order_value
FROM c LEFT JOIN s USING (user_id)
