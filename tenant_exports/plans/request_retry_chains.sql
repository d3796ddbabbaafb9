-- Each export request across its retries.
WITH r AS (
  SELECT DISTINCT invocation_id, request_id, attempt, started_at, payload, error
  FROM function_invocations WHERE function = 'csv_export'
), p AS (
  SELECT *, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                 THEN json_extract_string(payload, '$.tenant') END AS tenant
    , row_number() OVER (PARTITION BY request_id ORDER BY attempt, invocation_id) AS first_rank
    , row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, started_at DESC, invocation_id DESC) AS last_rank
  FROM r
)
SELECT request_id
  , max(tenant) FILTER (WHERE first_rank = 1) AS tenant
  , count(*) AS attempts, max(attempt) AS max_attempt
  , min(started_at) AS first_started_at, max(started_at) AS last_started_at
  , bool_or(error IS NULL) AS succeeded
  , max(error) FILTER (WHERE last_rank = 1) AS final_error
FROM p GROUP BY request_id
