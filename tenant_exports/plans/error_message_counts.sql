-- Failures per function and first line of the error.
WITH r AS (SELECT DISTINCT * FROM function_invocations WHERE error IS NOT NULL)
SELECT function, split_part(error, chr(10), 1) AS message, count(*) AS failures
  , count(DISTINCT CASE WHEN function = 'csv_export' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                        THEN json_extract_string(payload, '$.tenant') END) AS tenants
  , min(started_at) AS first_at, max(started_at) AS last_at
FROM r GROUP BY 1, 2
