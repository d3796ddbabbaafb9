-- One row per record of each object-created event.
WITH r AS (
  SELECT DISTINCT invocation_id, payload FROM function_invocations WHERE function = 'file_notify'
), p AS (
  SELECT invocation_id, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                             AND json_type(payload, '$.Records') = 'ARRAY' THEN json_extract(payload, '$.Records') END AS recs
  FROM r
), e AS (
  SELECT invocation_id, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i FROM p WHERE recs IS NOT NULL
)
SELECT invocation_id, CAST(i AS INTEGER) AS pos
  , json_extract_string(recs, '$[' || i || '].eventName') AS event_name
  , json_extract_string(recs, '$[' || i || '].s3.bucket.name') AS bucket
  , json_extract_string(recs, '$[' || i || '].s3.object.key') AS raw_key
  , TRY_CAST(json_extract_string(recs, '$[' || i || '].s3.object.size') AS BIGINT) AS size
FROM e
