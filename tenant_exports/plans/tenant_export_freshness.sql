-- Last successful export per tenant and failures since.
WITH r AS (
  SELECT DISTINCT invocation_id, started_at, payload, error FROM function_invocations WHERE function = 'csv_export'
), t AS (
  SELECT CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
              THEN json_extract_string(payload, '$.tenant') END AS tenant, started_at, error
  FROM r
), l AS (
  SELECT tenant, max(started_at) FILTER (WHERE error IS NULL) AS last_success_at FROM t WHERE tenant IS NOT NULL GROUP BY tenant
)
SELECT l.tenant, l.last_success_at, count(*) FILTER (WHERE t.error IS NULL) AS successes
  , count(*) FILTER (WHERE t.error IS NOT NULL) AS failures
  , count(*) FILTER (WHERE t.error IS NOT NULL AND (l.last_success_at IS NULL OR t.started_at > l.last_success_at)) AS failures_since_success
FROM l JOIN t ON t.tenant = l.tenant GROUP BY l.tenant, l.last_success_at
