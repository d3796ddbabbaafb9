-- Entity and payroll field pairs with more than one attribute row.
SELECT tenant, entity_id, field_id, count(*) AS rows, count(DISTINCT field_value) AS distinct_values
FROM configurable_form_core_field_value
WHERE field_id IN (5, 6, 12, 16, 17, 19)
GROUP BY 1, 2, 3 HAVING count(*) > 1
