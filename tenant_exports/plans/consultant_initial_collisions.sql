-- Initials shared by consultants of one tenant.
SELECT tenant, initials, count(*) AS users, list(id ORDER BY id) AS user_ids
FROM (SELECT tenant, id, substring(first_name, 1, 1) || substring(last_name, 1, 1) AS initials FROM user_account)
WHERE initials IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
