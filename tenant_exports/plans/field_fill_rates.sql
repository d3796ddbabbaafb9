-- Candidates per tenant with a non-blank value for each payroll field.
WITH t AS (SELECT tenant, count(*) AS candidates FROM candidate GROUP BY tenant)
, f AS (SELECT unnest([5, 6, 12, 16, 17, 19]) AS field_id)
, filled AS (
  SELECT c.tenant, v.field_id, count(DISTINCT c.id) AS filled
  FROM candidate c
  JOIN configurable_form_core_field_value v ON v.entity_id = c.id AND v.tenant = c.tenant
  WHERE v.field_id IN (5, 6, 12, 16, 17, 19) AND v.field_value IS NOT NULL
    AND trim(v.field_value, ' ' || chr(9) || chr(13) || chr(10)) <> ''
  GROUP BY 1, 2
)
SELECT t.tenant, CAST(f.field_id AS INTEGER) AS field_id, t.candidates, coalesce(filled.filled, 0) AS filled
  , coalesce(filled.filled, 0) / t.candidates AS fill_rate
FROM t, f
LEFT JOIN filled ON filled.tenant = t.tenant AND filled.field_id = f.field_id
