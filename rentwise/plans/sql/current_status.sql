-- Current status per order in the decision feed: latest by (decided_at, decision_id), distinct decisions.
SELECT order_id, lower(trim(arg_max(status, (decided_at, decision_id)))) AS status,
       max(decided_at) AS decided_at, arg_max(decision_id, (decided_at, decision_id)) AS decision_id,
       count(DISTINCT decision_id) AS decisions
FROM status_decisions GROUP BY order_id
