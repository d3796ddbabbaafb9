-- One row per owner id list element, with its 0-based position.
SELECT tenant, candidate_id, CAST(pos - 1 AS INTEGER) AS pos, owner_id
FROM (
  SELECT tenant, candidate_id
    , unnest(candidate_owner_ids) AS owner_id
    , generate_subscripts(candidate_owner_ids, 1) AS pos
  FROM candidate_extension
)
