-- Valid fact rows of any status dated after 2025-06-30 minus 21 days.
SELECT *
FROM {revenue_fact}
WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND revenue_raw IS NOT NULL AND revenue IS NOT NULL
  AND first_source IS NOT NULL AND last_source IS NOT NULL
  AND order_date > DATE '2025-06-30' - 21
