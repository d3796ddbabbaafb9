-- Candidates without an application of their tenant.
SELECT c.tenant, c.id AS candidate_id, c.last_name, c.first_name
FROM candidate c
WHERE NOT EXISTS (SELECT 1 FROM position_candidate pc WHERE pc.candidate_id = c.id AND pc.tenant = c.tenant)
