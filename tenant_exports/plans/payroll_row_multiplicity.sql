-- Payroll rows per candidate with applications, from counts of applications, offers, details and attributes.
WITH apps AS (
  SELECT pc.tenant, pc.id AS app_id, pc.candidate_id
  FROM position_candidate pc JOIN candidate c ON c.id = pc.candidate_id AND c.tenant = pc.tenant
), offer_d AS (
  SELECT o.tenant, o.id, o.position_candidate_id
    , (SELECT count(*) FROM offer_personal_info opi WHERE opi.offer_id = o.id AND opi.tenant = o.tenant) AS d
  FROM offer o
), per_app AS (
  SELECT a.tenant, a.candidate_id, a.app_id, count(od.id) AS offers, coalesce(sum(od.d), 0) AS detail_rows
    , greatest(1, coalesce(sum(greatest(1, od.d)), 0)) AS app_rows
  FROM apps a LEFT JOIN offer_d od ON od.position_candidate_id = a.app_id AND od.tenant = a.tenant
  GROUP BY 1, 2, 3
), attr AS (
  SELECT tenant, entity_id, product(n) AS f
  FROM (SELECT tenant, entity_id, field_id, count(*) AS n FROM configurable_form_core_field_value
        WHERE field_id IN (5, 6, 12, 16, 17, 19) GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT p.tenant, p.candidate_id, count(*) AS applications, CAST(sum(p.offers) AS BIGINT) AS offers
  , CAST(sum(p.detail_rows) AS BIGINT) AS detail_rows, CAST(coalesce(attr.f, 1) AS BIGINT) AS attr_factor
  , CAST(coalesce(attr.f, 1) * sum(p.app_rows) AS BIGINT) AS payroll_rows
FROM per_app p LEFT JOIN attr ON attr.entity_id = p.candidate_id AND attr.tenant = p.tenant
GROUP BY p.tenant, p.candidate_id, attr.f
