-- Marts' input for run date 2025-06-30: valid fact rows that are pending and
-- inside the 21-day hot window, or accepted of any date.
SELECT *
FROM {revenue_fact}
WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND revenue_raw IS NOT NULL AND revenue IS NOT NULL
  AND first_source IS NOT NULL AND last_source IS NOT NULL
  AND ((status = 'pending' AND order_date > DATE '2025-06-30' - 21) OR status = 'accepted')
