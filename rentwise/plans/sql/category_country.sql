-- Accepted revenue and rented days by category and country of origin.
SELECT coalesce(c.category_name, '') AS category_name, coalesce(n.continent, '') AS continent,
       coalesce(n.country_name, '') AS country_name, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.revenue) AS DECIMAL(38, 3)) AS revenue, coalesce(sum(s.rent_days), 0) AS rent_days
FROM {revenue_fact} f
JOIN staged_orders s ON s.id = f.order_id
LEFT JOIN category c ON c.id = f.category_id
LEFT JOIN country n ON n.id = f.country_id
WHERE f.status = 'accepted' AND f.item_id IS NOT NULL
GROUP BY 1, 2, 3
