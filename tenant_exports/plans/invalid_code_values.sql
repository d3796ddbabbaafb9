-- Candidates per tenant whose gender or marital code has no label.
SELECT tenant, count(*) AS candidates
  , count(*) FILTER (WHERE male IS NULL) AS gender_null
  , count(*) FILTER (WHERE male IS NOT NULL AND male NOT IN (0, 1)) AS gender_unmapped
  , count(*) FILTER (WHERE maritalstatus IS NULL) AS marital_null
  , count(*) FILTER (WHERE maritalstatus IS NOT NULL AND maritalstatus NOT BETWEEN 1 AND 7) AS marital_unmapped
FROM candidate GROUP BY tenant
