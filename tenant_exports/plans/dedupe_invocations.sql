-- One row per invocation; copies are identical rows.
SELECT DISTINCT invocation_id, function, request_id, attempt, enqueued_at, started_at, duration_ms, payload, error
FROM function_invocations
