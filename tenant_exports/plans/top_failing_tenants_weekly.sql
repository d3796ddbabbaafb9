-- The five tenants with most failed exports per week starting Monday (UTC).
WITH r AS (
  SELECT DISTINCT invocation_id, started_at, payload, error FROM function_invocations WHERE function = 'csv_export'
), t AS (
  SELECT CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
              THEN json_extract_string(payload, '$.tenant') END AS tenant
    , CAST(date_trunc('week', started_at) AS DATE) AS week_start, error
  FROM r
), w AS (
  SELECT week_start, tenant, count(error) AS failures, count(*) AS invocations
  FROM t WHERE tenant IS NOT NULL GROUP BY 1, 2 HAVING count(error) >= 1
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, tenant, failures, invocations
FROM (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY failures DESC, tenant) AS rank FROM w)
WHERE rank <= 5
