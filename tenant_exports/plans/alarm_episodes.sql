-- Runs of consecutive breaching minutes per function.
WITH w AS (
  SELECT function, date_trunc('minute', started_at) AS window_start, count(error) AS errors
  FROM (SELECT DISTINCT * FROM function_invocations) GROUP BY 1, 2 HAVING count(error) >= 1
), i AS (
  SELECT *, epoch(window_start) / 60 - row_number() OVER (PARTITION BY function ORDER BY window_start) AS island FROM w
)
SELECT function, min(window_start) AS episode_start, max(window_start) + INTERVAL 60 SECOND AS episode_end
  , count(*) AS minutes, CAST(sum(errors) AS BIGINT) AS errors
FROM i GROUP BY function, island
