-- Normalised emails shared by candidates of one tenant.
SELECT tenant, email_norm, count(*) AS candidates, min(id) AS min_candidate_id
FROM (SELECT tenant, id, nullif(lower(trim(email, ' ' || chr(9) || chr(13) || chr(10))), '') AS email_norm FROM candidate)
WHERE email_norm IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
