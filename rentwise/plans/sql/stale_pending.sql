-- Orders still pending 21 or more days before 2025-06-30.
SELECT id, order_date, user_id, CAST(date_diff('day', order_date, DATE '2025-06-30') AS INTEGER) AS days_pending
FROM rent_orders WHERE status = 'pending' AND order_date <= DATE '2025-06-30' - 21
