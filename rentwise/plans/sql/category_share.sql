-- Each category's share of a month's distinct orders and revenue (months of all years merge).
WITH cells AS (
    SELECT month(a.order_date) AS order_month,
           coalesce(c.category_name, '') AS category_name,
           count(DISTINCT a.order_id) AS orders,
           CAST(round_even(sum(a.revenue), 2) AS DECIMAL(18, 2)) AS revenue
    FROM {active_revenue} a
    LEFT JOIN category c ON c.id = a.category_id
    GROUP BY 1, 2
),
parts AS (
    SELECT *, sum(orders) OVER (PARTITION BY order_month) AS part_orders,
              sum(revenue) OVER (PARTITION BY order_month) AS part_revenue
    FROM cells
)
SELECT CAST(order_month AS INTEGER) AS order_month, category_name, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(part_orders AS BIGINT) AS part_orders, CAST(part_revenue AS DECIMAL(38, 2)) AS part_revenue,
       CASE WHEN part_orders = 0 THEN NULL ELSE CAST(
           ((100 * orders) // part_orders
            + CASE WHEN 2 * ((100 * orders) % part_orders) > part_orders
                     OR (2 * ((100 * orders) % part_orders) = part_orders AND ((100 * orders) // part_orders) % 2 = 1)
                   THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18, 2)) END AS orders_percent,
       CASE WHEN part_revenue = 0 THEN NULL ELSE CAST(
           (CAST(revenue * 100 AS HUGEINT) * 100 // CAST(part_revenue * 100 AS HUGEINT)) / 100.0 AS DECIMAL(18, 2))
       END AS revenue_percent
FROM parts
