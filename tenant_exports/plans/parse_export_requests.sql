-- Tenant, file name and destination of each export request.
WITH r AS (
  SELECT DISTINCT invocation_id, request_id, payload FROM function_invocations WHERE function = 'csv_export'
), p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM r
), f AS (
  SELECT invocation_id, request_id, ok AS valid_json
    , CASE WHEN ok THEN json_extract_string(payload, '$.tenant') END AS tenant
    , CASE WHEN ok THEN coalesce(nullif(json_extract_string(payload, '$.csv_file_name'), ''), 'output.csv') END AS csv_file_name
  FROM p
)
SELECT invocation_id, request_id, valid_json, tenant, csv_file_name, tenant || '/' || csv_file_name AS dest FROM f
