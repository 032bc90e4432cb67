-- Valid fact rows whose status is not exactly 'pending', of any date: the backfilled history.
SELECT *
FROM {revenue_fact}
WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND revenue_raw IS NOT NULL AND revenue IS NOT NULL
  AND first_source IS NOT NULL AND last_source IS NOT NULL
  AND status <> 'pending'
