-- Counts the runs that cover each start and each midnight, one by one.
WITH runs AS (
  SELECT function, started_at AS s, started_at + to_milliseconds(duration_ms) AS e
  FROM (SELECT DISTINCT * FROM function_invocations) WHERE duration_ms > 0),
midnights AS (SELECT DISTINCT function, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS t FROM runs),
instants AS (SELECT function, s AS t FROM runs UNION SELECT function, t FROM midnights),
covered AS (
  SELECT i.function, i.t, count(*) AS n FROM instants i JOIN runs r ON r.function = i.function AND r.s <= i.t AND r.e > i.t GROUP BY ALL)
SELECT function, CAST(t AS DATE) AS day, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at FROM covered GROUP BY ALL
