-- Location country codes (NULL included) matching no country.
WITH u AS (
  SELECT cl.tenant, cl.id, cl.country_code FROM common_location cl
  WHERE NOT EXISTS (SELECT 1 FROM country c WHERE c.code = cl.country_code)
)
SELECT u.country_code, count(*) AS locations
  , (SELECT count(*) FROM candidate c JOIN u u2 ON u2.id = c.current_location_id AND u2.tenant = c.tenant
     WHERE u2.country_code IS NOT DISTINCT FROM u.country_code) AS candidates
FROM u GROUP BY u.country_code
