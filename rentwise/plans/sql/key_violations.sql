-- Duplicate primary keys and orphan foreign keys across the source tables.
SELECT 'rent_orders.id' AS "check", 'duplicate' AS kind, CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM rent_orders GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'crm_rent.id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM crm_rent GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order_lines.id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM order_lines GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'rental_items.id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM rental_items GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'category.id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM category GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'country.id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM country GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ad_costs.cost_date,cost_source', 'duplicate', strftime(cost_date, '%Y-%m-%d') || '|' || cost_source, count(*)
          FROM ad_costs GROUP BY cost_date, cost_source HAVING count(*) > 1
UNION ALL SELECT 'order_lines.order_id', 'orphan', CAST(order_id AS VARCHAR), count(*) FROM order_lines
          WHERE order_id NOT IN (SELECT id FROM rent_orders) GROUP BY order_id
UNION ALL SELECT 'crm_rent.id', 'orphan', CAST(id AS VARCHAR), count(*) FROM crm_rent
          WHERE id NOT IN (SELECT id FROM rent_orders) GROUP BY id
UNION ALL SELECT 'status_decisions.order_id', 'orphan', CAST(order_id AS VARCHAR), count(*) FROM status_decisions
          WHERE order_id NOT IN (SELECT id FROM rent_orders) GROUP BY order_id
UNION ALL SELECT 'order_lines.item_id', 'orphan', CAST(item_id AS VARCHAR), count(*) FROM order_lines
          WHERE item_id NOT IN (SELECT id FROM rental_items) GROUP BY item_id
UNION ALL SELECT 'rental_items.category_id', 'orphan', CAST(category_id AS VARCHAR), count(*) FROM rental_items
          WHERE category_id NOT IN (SELECT id FROM category) GROUP BY category_id
UNION ALL SELECT 'rental_items.country_id', 'orphan', CAST(country_id AS VARCHAR), count(*) FROM rental_items
          WHERE country_id NOT IN (SELECT id FROM country) GROUP BY country_id
