-- Applications paired with their candidate.
SELECT pc.tenant, pc.id AS application_id, pc.candidate_id, c.last_name, c.first_name
FROM position_candidate pc
JOIN candidate c ON c.id = pc.candidate_id AND c.tenant = pc.tenant
