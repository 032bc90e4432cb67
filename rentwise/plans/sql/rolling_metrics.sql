-- Dense date x channel grid from 2024-01-01 to 2025-06-30 with running totals and 5-row trailing means.
WITH days AS (
    SELECT CAST(d AS DATE) AS order_date FROM range(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
),
channels AS (SELECT DISTINCT last_source FROM {finalised_revenue}),
daily AS (
    SELECT order_date, last_source, CAST(round_even(sum(revenue), 2) AS DECIMAL(18, 2)) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM {active_revenue}
    WHERE order_date >= DATE '2024-01-01'
    GROUP BY 1, 2
),
cells AS (
    SELECT g.order_date, g.last_source,
           CAST(coalesce(d.revenue, 0) AS DECIMAL(18, 2)) AS revenue,
           CAST(coalesce(d.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(c.visits, 0) AS INTEGER) AS visits,
           CAST(coalesce(c.costs, 0) AS DECIMAL(18, 2)) AS costs
    FROM (SELECT * FROM days CROSS JOIN channels) g
    LEFT JOIN daily d ON d.order_date = g.order_date AND d.last_source = g.last_source
    LEFT JOIN ad_costs c ON c.cost_date = g.order_date AND c.cost_source = g.last_source
)
SELECT order_date, last_source, revenue, orders, visits, costs,
       CAST(sum(orders) OVER run AS BIGINT) AS cumul_orders,
       CAST(sum(revenue) OVER run AS DECIMAL(38, 2)) AS cumul_revenue,
       CAST(sum(visits) OVER run AS BIGINT) AS cumul_visits,
       CAST(sum(costs) OVER run AS DECIMAL(38, 2)) AS cumul_costs,
       CAST(sum(orders) OVER trail AS DOUBLE) / count(*) OVER trail AS rolling_orders,
       CAST(sum(revenue) OVER trail AS DOUBLE) / count(*) OVER trail AS rolling_revenue,
       CAST(sum(visits) OVER trail AS DOUBLE) / count(*) OVER trail AS rolling_visits,
       CAST(sum(costs) OVER trail AS DOUBLE) / count(*) OVER trail AS rolling_costs
FROM cells
WINDOW run AS (PARTITION BY last_source ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       trail AS (PARTITION BY last_source ORDER BY order_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
