-- Priority-tier first and last touch of every source order, by ranking unnested touches.
WITH touch AS (
    SELECT order_id, position, source,
           CASE WHEN source IN ('vk-cpc', 'yandex-cpc') THEN 1
                WHEN source IN ('yandex organic', 'google organic') THEN 2 ELSE 3 END AS tier
    FROM {order_touches}
),
ranked AS (
    SELECT order_id, source,
           row_number() OVER (PARTITION BY order_id ORDER BY tier, position) AS first_rank,
           row_number() OVER (PARTITION BY order_id ORDER BY tier, position DESC) AS last_rank,
           count(*) OVER (PARTITION BY order_id) AS n
    FROM touch
)
SELECT o.id,
       max(CASE WHEN r.first_rank = 1 THEN r.source END) AS first_source,
       max(CASE WHEN r.last_rank = 1 THEN r.source END) AS last_source,
       CAST(coalesce(max(r.n), 0) AS INTEGER) AS touches
FROM rent_orders o
LEFT JOIN ranked r ON r.order_id = o.id
GROUP BY o.id
