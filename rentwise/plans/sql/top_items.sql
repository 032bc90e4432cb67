-- Ten items with the most accepted net revenue per month; ties by item id.
WITH c AS (
    SELECT strftime(order_date, '%Y-%m') AS month, item_id, CAST(sum(revenue) AS DECIMAL(38, 3)) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM {revenue_fact} WHERE status = 'accepted' AND item_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2
)
SELECT month, rank, item_id, revenue, orders FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, item_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
