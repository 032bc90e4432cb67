-- The revenue fact over all orders with rental terms and all lines of known items, with no earlier staging;
-- each order has the status that the whole decision feed gives it.
WITH merged AS (SELECT * FROM {merged_orders}),
nothing AS (SELECT CAST(NULL AS BIGINT) AS id WHERE false),
all_orders AS (SELECT * FROM {stage_orders_appended|rent_orders:merged,staged_orders:nothing}),
all_lines AS (SELECT * FROM {stage_lines_appended|staged_lines:nothing})
SELECT * EXCLUDE (row_id) FROM {revenue_fact|staged_orders:all_orders,staged_lines:all_lines}
