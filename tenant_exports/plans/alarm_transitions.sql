-- Breaching minutes whose preceding minute did not breach.
WITH w AS (
  SELECT function, date_trunc('minute', started_at) AS window_start, count(error) AS errors
  FROM (SELECT DISTINCT * FROM function_invocations) GROUP BY 1, 2 HAVING count(error) >= 1
)
SELECT a.function, a.window_start, a.errors FROM w a
WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.function = a.function AND b.window_start = a.window_start - INTERVAL 60 SECOND)
