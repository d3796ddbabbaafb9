-- Export requests per tenant, UTC day of queueing and liveness state.
WITH r AS (
  SELECT DISTINCT invocation_id, attempt, enqueued_at, started_at, payload, error
  FROM function_invocations WHERE function = 'csv_export'
), p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
    , (epoch_us(started_at) - epoch_us(enqueued_at)) / 1000000.0 AS age
  FROM r
)
SELECT CASE WHEN ok THEN json_extract_string(payload, '$.tenant') END AS tenant
  , CAST(enqueued_at AS DATE) AS day
  , CASE WHEN age > 90 THEN 'expired' WHEN attempt > 3 THEN 'exhausted' ELSE 'live' END AS state
  , count(*) AS invocations, count(error) AS errors
FROM p GROUP BY 1, 2, 3
