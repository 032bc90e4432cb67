-- Daily orders from first-time and returning customers (guest orders count as new).
WITH r AS (
    SELECT order_date, user_id,
           user_id IS NULL OR row_number() OVER (PARTITION BY user_id ORDER BY order_date, id) = 1 AS is_new
    FROM rent_orders
)
SELECT order_date, sum(CASE WHEN is_new THEN 1 ELSE 0 END) AS new_orders,
       sum(CASE WHEN is_new THEN 0 ELSE 1 END) AS returning_orders,
       count(DISTINCT CASE WHEN is_new THEN user_id END) AS new_customers
FROM r GROUP BY 1
