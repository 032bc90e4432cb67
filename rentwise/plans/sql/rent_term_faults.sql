-- CRM rows inconsistent with themselves or their order.
SELECT id, reasons FROM (
    SELECT c.id,
           list_sort(list_filter([
               CASE WHEN c.rent_end <= c.rent_start THEN 'non_positive_period' END,
               CASE WHEN c.rent_start < c.order_date THEN 'starts_before_order' END,
               CASE WHEN o.id IS NOT NULL AND c.order_date <> o.order_date THEN 'date_mismatch' END,
               CASE WHEN o.id IS NULL THEN 'unknown_order' END], lambda x: x IS NOT NULL)) AS reasons
    FROM crm_rent c LEFT JOIN rent_orders o ON o.id = c.id
) WHERE len(reasons) > 0
