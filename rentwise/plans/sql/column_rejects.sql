-- Source rows failing a staging column rule, with the sorted distinct failed checks.
WITH o AS (
    SELECT 'rent_orders' AS source, r.id,
           list_filter([CASE WHEN c.id IS NULL THEN 'no_crm_row' END,
                        CASE WHEN length(c.promocode) > 30 THEN 'promocode_too_long' END,
                        CASE WHEN length(r.status) > 30 THEN 'status_too_long' END], lambda x: x IS NOT NULL) AS reasons
    FROM rent_orders r LEFT JOIN crm_rent c ON c.id = r.id
),
l AS (
    SELECT 'order_lines' AS source, ol.id,
           list_filter([CASE WHEN i.id IS NULL THEN 'unknown_item' END,
                        CASE WHEN length(i.item_name) > 30 THEN 'item_name_too_long' END], lambda x: x IS NOT NULL) AS reasons
    FROM order_lines ol LEFT JOIN rental_items i ON i.id = ol.item_id
),
c AS (
    SELECT 'country' AS source, id,
           list_filter([CASE WHEN population NOT BETWEEN 0 AND 4294967295 THEN 'population_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
    FROM country
)
SELECT source, id, list_sort(list_distinct(reasons)) AS reasons
FROM (SELECT * FROM o UNION ALL SELECT * FROM l UNION ALL SELECT * FROM c)
WHERE len(reasons) > 0
