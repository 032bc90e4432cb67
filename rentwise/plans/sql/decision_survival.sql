-- Kaplan-Meier share of orders still waiting for a decision, per entry month and whole hours since entry.
WITH firsts AS (
    SELECT order_id, min(decided_at) AS decided_at FROM status_decisions GROUP BY order_id
),
waits AS (
    SELECT strftime(created_at, '%Y-%m') AS month,
           coalesce(decided_at < TIMESTAMP '2025-07-01', false) AS is_decided,
           floor(epoch(least(coalesce(decided_at, TIMESTAMP '2025-07-01'), TIMESTAMP '2025-07-01') - created_at) / 3600) AS hours
    FROM rent_orders LEFT JOIN firsts ON order_id = id
    WHERE created_at < TIMESTAMP '2025-07-01' AND coalesce(decided_at >= created_at, true)
),
steps AS (
    SELECT w.month, w.hours, count(*) FILTER (o.hours = w.hours AND o.is_decided) AS decided, count(*) AS at_risk
    FROM (SELECT DISTINCT month, hours FROM waits WHERE is_decided) w JOIN waits o ON o.month = w.month AND o.hours >= w.hours
    GROUP BY w.month, w.hours
)
SELECT a.month, CAST(a.hours AS BIGINT) AS hours, a.at_risk, a.decided, product(1 - b.decided / b.at_risk) AS waiting_share
FROM steps a JOIN steps b ON b.month = a.month AND b.hours <= a.hours
GROUP BY a.month, a.hours, a.at_risk, a.decided
