-- Alarm message text per envelope, with the alarm name and state when it is JSON.
WITH r AS (
  SELECT DISTINCT invocation_id, payload FROM function_invocations WHERE function = 'error_alarm'
), m AS (
  SELECT invocation_id, coalesce(CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                                      THEN json_extract_string(payload, '$.Records[0].Sns.Message') END, 'None') AS message
  FROM r
)
SELECT invocation_id, message
  , CASE WHEN CASE WHEN json_valid(message) THEN json_type(message) = 'OBJECT' ELSE false END
         THEN json_extract_string(message, '$.AlarmName') END AS alarm_name
  , CASE WHEN CASE WHEN json_valid(message) THEN json_type(message) = 'OBJECT' ELSE false END
         THEN json_extract_string(message, '$.NewStateValue') END AS new_state
FROM m
