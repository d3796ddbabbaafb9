-- Each export request labelled by age and attempt.
SELECT invocation_id, request_id, attempt, age_seconds
  , CASE WHEN age_seconds > 90 THEN 'expired' WHEN attempt > 3 THEN 'exhausted' ELSE 'live' END AS state
FROM (
  SELECT DISTINCT invocation_id, request_id, attempt
    , (epoch_us(started_at) - epoch_us(enqueued_at)) / 1000000.0 AS age_seconds
  FROM function_invocations WHERE function = 'csv_export'
)
