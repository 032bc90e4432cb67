-- Accepted revenue with subtotals over year > month > category > last-touch channel.
SELECT CASE grouping(year, month, category_id, last_source)
            WHEN 0 THEN 'channel' WHEN 1 THEN 'category' WHEN 3 THEN 'month' WHEN 7 THEN 'year' ELSE 'total' END AS level,
       year, month, category_id, last_source, count(DISTINCT order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38, 3)) AS revenue
FROM (SELECT year(order_date) AS year, month(order_date) AS month, category_id, last_source, order_id, revenue
      FROM {revenue_fact} WHERE status = 'accepted')
GROUP BY ROLLUP (year, month, category_id, last_source)
