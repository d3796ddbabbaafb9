-- Chat alert text per alarm envelope.
WITH r AS (
  SELECT DISTINCT invocation_id, payload FROM function_invocations WHERE function = 'error_alarm'
), m AS (
  SELECT invocation_id, coalesce(CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                                      THEN json_extract_string(payload, '$.Records[0].Sns.Message') END, 'None') AS message
  FROM r
)
SELECT invocation_id, message
  , ':boom:ALERT:boom:' || chr(10) || ' export data got error: ' || message || ' ' || chr(10) || ' Check cloudwatch for the log' AS text
FROM m
