-- Monthly accepted revenue by last touch against each spend channel's costs and visits.
WITH months AS (
    SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)
),
channels AS (SELECT unnest(['yandex-cpc', 'vk-cpc', 'google organic', 'yandex organic']) AS channel),
sales AS (
    SELECT strftime(order_date, '%Y-%m') AS month, last_source AS channel, count(DISTINCT order_id) AS orders,
           sum(revenue) AS revenue
    FROM {revenue_fact} WHERE status = 'accepted' GROUP BY 1, 2
),
spend AS (
    SELECT strftime(cost_date, '%Y-%m') AS month, cost_source AS channel, sum(costs) AS costs, sum(visits) AS visits
    FROM ad_costs GROUP BY 1, 2
),
cells AS (
    SELECT m.month, c.channel, coalesce(s.orders, 0) AS orders,
           CAST(coalesce(s.revenue, 0) AS DECIMAL(38, 3)) AS revenue,
           CAST(coalesce(p.costs, 0) AS DECIMAL(38, 2)) AS costs, coalesce(p.visits, 0) AS visits
    FROM months m CROSS JOIN channels c
    LEFT JOIN sales s ON s.month = m.month AND s.channel = c.channel
    LEFT JOIN spend p ON p.month = m.month AND p.channel = c.channel
)
SELECT *, CASE WHEN costs <> 0 THEN CAST(revenue AS DOUBLE) / CAST(costs AS DOUBLE) END AS roas,
          CASE WHEN orders <> 0 THEN CAST(costs AS DOUBLE) / orders END AS cost_per_order
FROM cells
