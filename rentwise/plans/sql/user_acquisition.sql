-- Per customer in active revenue: cohort date, first order that day, its channel, orders and revenue.
WITH a AS (SELECT * FROM {active_revenue}),
firsts AS (
    SELECT user_id, order_date AS min_date, order_id AS first_order_id, last_source AS acquisition_channel
    FROM (SELECT user_id, order_date, order_id, last_source,
                 row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rk FROM a)
    WHERE rk = 1
)
SELECT f.user_id, f.min_date, f.first_order_id, f.acquisition_channel,
       CAST(count(DISTINCT a.order_id) AS BIGINT) AS orders, CAST(sum(a.revenue) AS DECIMAL(38, 3)) AS revenue
FROM firsts f JOIN a USING (user_id)
GROUP BY 1, 2, 3, 4
