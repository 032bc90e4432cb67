-- (day, channel) pairs held by two or more cost rows; distinct (visits, costs) with NULL equal to NULL.
SELECT cost_date, cost_source, count(*) AS rows, count(DISTINCT (visits, costs)) AS distinct_rows
FROM ad_costs GROUP BY 1, 2 HAVING count(*) >= 2
