-- Unstaged source orders with CRM terms and a promocode of at most 30 characters: the rows appended to staging.
SELECT o.id, o.order_date, o.status, o.user_id, o.source_path, c.rent_start, c.rent_end,
       CAST(date_diff('day', c.rent_start, c.rent_end) AS INTEGER) AS rent_days, c.promocode
FROM rent_orders o JOIN crm_rent c ON c.id = o.id
WHERE o.id NOT IN (SELECT id FROM staged_orders) AND coalesce(length(c.promocode), 0) <= 30
