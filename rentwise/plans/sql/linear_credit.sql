-- Accepted revenue split equally over each order's touches, summed per touch text.
WITH o AS (
    SELECT order_id, source_path, sum(revenue) AS revenue
    FROM {revenue_fact} WHERE status = 'accepted' AND revenue IS NOT NULL GROUP BY 1, 2
),
t AS (
    SELECT order_id, revenue,
           CASE WHEN source_path IS NULL THEN ['direct'] WHEN source_path = '' THEN []::VARCHAR[]
                ELSE string_split(source_path, '/') END AS touches
    FROM o
)
SELECT source, sum(1.0 / n) AS credited_orders, sum(CAST(revenue AS DOUBLE) / n) AS credited_revenue
FROM (SELECT unnest(touches) AS source, len(touches) AS n, revenue FROM t)
GROUP BY 1
