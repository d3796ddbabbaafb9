WITH windows AS (
  SELECT function, date_trunc('minute', started_at) AS minute, count(error) AS errors FROM (SELECT DISTINCT * FROM function_invocations) GROUP BY ALL),
healthy AS (SELECT function, minute FROM windows WHERE errors = 0),
breaches AS (SELECT w.*, (SELECT min(h.minute) FROM healthy h WHERE h.function = w.function AND h.minute > w.minute) AS recovered_at FROM windows w WHERE errors > 0)
SELECT function, min(minute) AS opened_at, recovered_at, count(*) AS breaches, CAST(sum(errors) AS BIGINT) AS errors
FROM breaches WHERE recovered_at IS NOT NULL GROUP BY function, recovered_at
