-- Cohort mart: revenue cells by acquisition date and channel, stacked with every ad cost row.
WITH a AS (SELECT * FROM {active_revenue}),
firsts AS (
    SELECT user_id, order_date AS min_date, last_source AS first_cohort_source
    FROM (SELECT user_id, order_date, last_source,
                 row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rk FROM a)
    WHERE rk = 1
)
SELECT f.min_date, a.order_date, f.first_cohort_source, a.last_source,
       CAST(date_diff('day', f.min_date, a.order_date) AS INTEGER) AS delta,
       CAST(sum(round_even(a.revenue, 2)) AS DECIMAL(18, 2)) AS revenue,
       CAST(count(DISTINCT a.order_id) AS BIGINT) AS orders,
       0 AS visits, CAST(0 AS DECIMAL(18, 2)) AS costs
FROM a JOIN firsts f USING (user_id)
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT cost_date, cost_date, cost_source, cost_source, 0, CAST(0 AS DECIMAL(18, 2)), 0, visits,
       CAST(costs AS DECIMAL(18, 2))
FROM ad_costs
