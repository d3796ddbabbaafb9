-- Invocations and errors per function and UTC minute.
SELECT function, date_trunc('minute', started_at) AS window_start, count(*) AS invocations, count(error) AS errors
  , count(error) >= 1 AS breach
FROM (SELECT DISTINCT * FROM function_invocations) GROUP BY 1, 2
