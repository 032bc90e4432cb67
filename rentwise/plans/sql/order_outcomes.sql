-- Where every source order ends: in the marts, or the first step on the way that lost it.
SELECT o.id, o.order_date,
       CASE WHEN o.id IN (SELECT order_id FROM {active_revenue}) THEN 'in_marts'
            WHEN s.id IS NULL AND o.id NOT IN (SELECT id FROM crm_rent) THEN 'no_terms'
            WHEN s.id IS NULL THEN 'not_staged'
            WHEN o.id NOT IN (SELECT order_id FROM staged_lines) THEN 'no_lines'
            WHEN o.id NOT IN (
                SELECT order_id FROM {revenue_fact}
                WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND revenue_raw IS NOT NULL AND revenue IS NOT NULL
                  AND first_source IS NOT NULL AND last_source IS NOT NULL) THEN 'incomplete'
            WHEN s.status = 'pending' THEN 'expired'
            ELSE 'not_accepted' END AS outcome
FROM rent_orders o LEFT JOIN staged_orders s ON s.id = o.id
