-- Per promo code as stored (NULL its own row): orders, acceptance and revenue given away.
SELECT promocode, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN status = 'accepted' THEN order_id END) AS accepted_orders,
       CASE WHEN count(DISTINCT CASE WHEN status IN ('accepted', 'rejected') THEN order_id END) > 0
            THEN count(DISTINCT CASE WHEN status = 'accepted' THEN order_id END)
                 / count(DISTINCT CASE WHEN status IN ('accepted', 'rejected') THEN order_id END) END AS acceptance_rate,
       CAST(coalesce(sum(CASE WHEN status = 'accepted' THEN revenue_raw END), 0) AS DECIMAL(38, 2)) AS gross,
       CAST(coalesce(sum(CASE WHEN status = 'accepted' THEN revenue END), 0) AS DECIMAL(38, 3)) AS net,
       CAST(coalesce(sum(CASE WHEN status = 'accepted' THEN revenue_raw END), 0)
            - coalesce(sum(CASE WHEN status = 'accepted' THEN revenue END), 0) AS DECIMAL(38, 3)) AS discount
FROM {revenue_fact}
GROUP BY promocode
