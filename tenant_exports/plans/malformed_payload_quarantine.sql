-- Invocations whose payload cannot be used, with the reason.
WITH r AS (SELECT DISTINCT invocation_id, function, payload FROM function_invocations)
, p AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM r)
, q AS (
  SELECT invocation_id, function
    , CASE WHEN NOT ok THEN 'invalid_json'
           WHEN function = 'csv_export' AND coalesce(json_extract_string(payload, '$.tenant'), '') = '' THEN 'missing_tenant'
           WHEN function = 'file_notify' AND coalesce(CASE WHEN json_type(payload, '$.Records') = 'ARRAY'
                THEN json_array_length(payload, '$.Records') END, 0) = 0 THEN 'no_records'
      END AS reason
    , payload
  FROM p
)
SELECT * FROM q WHERE reason IS NOT NULL
