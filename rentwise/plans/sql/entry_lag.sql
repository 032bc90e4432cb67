-- Orders per whole days between order date and entry time, with shares and cumulative shares.
WITH c AS (
    SELECT CAST(date_diff('day', order_date, CAST(created_at AS DATE)) AS INTEGER) AS lag_days, count(*) AS orders
    FROM rent_orders GROUP BY 1
)
SELECT lag_days, orders, orders / sum(orders) OVER () AS share,
       CASE WHEN lag_days IS NOT NULL THEN
           sum(orders) OVER (PARTITION BY lag_days IS NOT NULL ORDER BY lag_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(orders) OVER (PARTITION BY lag_days IS NOT NULL) END AS cumulative_share
FROM c
