-- Orders with no CRM rental-terms row.
SELECT id, order_date FROM rent_orders WHERE id NOT IN (SELECT id FROM crm_rent)
