-- Daily distinct orders and rounded revenue per last-touch channel over active revenue.
SELECT order_date, last_source, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(round_even(sum(revenue), 2) AS DECIMAL(18, 2)) AS revenue
FROM {active_revenue}
GROUP BY 1, 2
