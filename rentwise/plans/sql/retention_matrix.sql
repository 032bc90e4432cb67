-- Customers by month of first accepted order and months since.
WITH a AS (SELECT * FROM {revenue_fact} WHERE status = 'accepted' AND user_id IS NOT NULL),
c AS (SELECT user_id, min(order_date) AS first FROM a GROUP BY 1),
r AS (
    SELECT strftime(c.first, '%Y-%m') AS cohort_month,
           CAST((year(a.order_date) * 12 + month(a.order_date)) - (year(c.first) * 12 + month(c.first)) AS INTEGER) AS month_offset,
           a.user_id, a.order_id, a.revenue
    FROM a JOIN c USING (user_id)
),
sizes AS (SELECT strftime(first, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT r.cohort_month, r.month_offset, count(DISTINCT r.user_id) AS active_users, count(DISTINCT r.order_id) AS orders,
       CAST(sum(r.revenue) AS DECIMAL(38, 3)) AS revenue, s.cohort_size
FROM r JOIN sizes s USING (cohort_month)
GROUP BY r.cohort_month, r.month_offset, s.cohort_size
