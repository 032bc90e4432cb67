-- Days between each customer's consecutive orders, ordered by (order_date, id).
SELECT user_id, id AS order_id, prev_id AS prev_order_id, CAST(date_diff('day', prev_date, order_date) AS INTEGER) AS gap_days
FROM (
    SELECT user_id, id, order_date,
           lag(id) OVER (PARTITION BY user_id ORDER BY order_date, id) AS prev_id,
           lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date, id) AS prev_date
    FROM rent_orders WHERE user_id IS NOT NULL
) WHERE prev_id IS NOT NULL
