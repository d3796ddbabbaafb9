-- Distinct candidates each consultant owns and their applications.
WITH owned AS (
  SELECT DISTINCT tenant, owner_id AS user_id, candidate_id
  FROM (SELECT tenant, candidate_id, unnest(candidate_owner_ids) AS owner_id FROM candidate_extension)
  WHERE owner_id IS NOT NULL
)
SELECT ua.tenant, ua.id AS user_id, ua.name
  , (SELECT count(*) FROM owned WHERE owned.user_id = ua.id AND owned.tenant = ua.tenant) AS candidates
  , (SELECT count(*) FROM owned JOIN position_candidate pc ON pc.candidate_id = owned.candidate_id AND pc.tenant = owned.tenant
     WHERE owned.user_id = ua.id AND owned.tenant = ua.tenant) AS applications
FROM user_account ua
