-- Every staged cost row, unchanged.
SELECT cost_date, cost_source, visits, costs FROM ad_costs
