-- Accepted orders per category and rental length, with mean lead days.
WITH p AS (
    SELECT DISTINCT o.id, l.category_id, o.rent_days, date_diff('day', o.order_date, o.rent_start) AS lead
    FROM staged_orders o JOIN staged_lines l ON l.order_id = o.id WHERE o.status = 'accepted'
)
SELECT category_id, rent_days, count(DISTINCT id) AS orders, avg(lead) AS avg_lead_days FROM p GROUP BY 1, 2
