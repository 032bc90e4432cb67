-- Runs of two or more orders of a customer, each entered less than 60 minutes after the one before.
WITH gaps AS (
    SELECT user_id, created_at,
           created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) < INTERVAL 60 MINUTE AS follows
    FROM rent_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
runs AS (
    SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS run
    FROM gaps
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS orders
FROM runs GROUP BY user_id, run HAVING count(*) > 1
