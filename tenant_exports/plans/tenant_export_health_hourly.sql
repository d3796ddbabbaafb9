-- Export invocations and failures per tenant and UTC hour.
WITH r AS (
  SELECT DISTINCT invocation_id, started_at, payload, error FROM function_invocations WHERE function = 'csv_export'
), t AS (
  SELECT CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
              THEN json_extract_string(payload, '$.tenant') END AS tenant, started_at, error
  FROM r
)
SELECT tenant, date_trunc('hour', started_at) AS hour_start, count(*) AS invocations, count(error) AS errors
  , count(error) / count(*) AS failure_rate
FROM t GROUP BY 1, 2
