-- The status code and JSON body each function reported per invocation.
WITH r AS (SELECT DISTINCT invocation_id, function, payload, error FROM function_invocations)
, p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM r
), f AS (
  SELECT *,
    CASE WHEN ok THEN json_extract_string(payload, '$.tenant') END AS tenant,
    CASE WHEN ok THEN coalesce(nullif(json_extract_string(payload, '$.csv_file_name'), ''), 'output.csv') END AS name,
    CASE WHEN ok AND json_type(payload, '$.Records') = 'ARRAY'
         THEN json_extract_string(payload, '$.Records[0].s3.object.key') END AS raw_key
  FROM p
), t AS (
  SELECT invocation_id, function, error,
    CASE
      WHEN error IS NOT NULL AND function = 'csv_export'
        THEN 'Failed to export ' || coalesce(tenant || '/' || name, 'None') || ' with error: ' || error
      WHEN error IS NOT NULL THEN 'Cannot send notification: ' || error
      WHEN function = 'csv_export' THEN 'exported csv successfully'
      WHEN function = 'file_notify'
        THEN 'File key ' || coalesce(url_decode(replace(raw_key, '+', ' ')), 'None') || ' has been uploaded successfully'
      WHEN function = 'error_alarm' THEN 'send alarm successfully'
    END AS text
  FROM f
)
SELECT invocation_id, function, CASE WHEN error IS NULL THEN 200 ELSE 500 END AS status_code,
  to_json(text)::VARCHAR AS body
FROM t
