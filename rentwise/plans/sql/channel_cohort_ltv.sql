-- Accepted revenue in each customer's first 90 days, per acquisition channel and cohort month.
WITH a AS (SELECT * FROM {revenue_fact} WHERE status = 'accepted' AND user_id IS NOT NULL),
f AS (
    SELECT user_id, order_date AS first_date, last_source AS acquisition_channel FROM (
        SELECT user_id, order_date, last_source,
               row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rk FROM a) WHERE rk = 1
)
SELECT f.acquisition_channel, strftime(f.first_date, '%Y-%m') AS cohort_month,
       count(DISTINCT a.user_id) AS customers, count(DISTINCT a.order_id) AS orders,
       CAST(coalesce(sum(a.revenue), 0) AS DECIMAL(38, 3)) AS revenue,
       CAST(coalesce(sum(a.revenue), 0) AS DOUBLE) / count(DISTINCT a.user_id) AS revenue_per_customer
FROM a JOIN f USING (user_id)
WHERE a.order_date <= f.first_date + 90
GROUP BY 1, 2
