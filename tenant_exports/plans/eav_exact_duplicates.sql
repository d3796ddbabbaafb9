-- Attribute rows stored more than once.
SELECT entity_id, tenant, field_id, field_value, count(*) AS copies
FROM configurable_form_core_field_value
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
