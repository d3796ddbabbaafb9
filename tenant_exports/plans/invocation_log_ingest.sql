-- The de-duplicated invocation log with the UTC day of start.
SELECT DISTINCT invocation_id, function, request_id, attempt, enqueued_at, started_at, duration_ms, payload, error,
  CAST(started_at AS DATE) AS day
FROM function_invocations
