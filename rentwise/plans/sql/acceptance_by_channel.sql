-- Monthly decided and accepted orders per last-touch channel.
SELECT strftime(o.order_date, '%Y-%m') AS month, a.last_source, count(*) AS decided,
       sum(CASE WHEN o.status = 'accepted' THEN 1 ELSE 0 END) AS accepted,
       sum(CASE WHEN o.status = 'accepted' THEN 1 ELSE 0 END) / count(*) AS rate
FROM rent_orders o JOIN {order_attribution} a ON a.id = o.id
WHERE o.status IN ('accepted', 'rejected')
GROUP BY 1, 2
