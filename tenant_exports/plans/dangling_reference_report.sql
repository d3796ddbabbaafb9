-- Non-NULL references and those matching no row, per reference and source tenant.
SELECT 'candidate.user_account_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.user_account_id AS v, EXISTS (SELECT 1 FROM user_account t WHERE t.id = s.user_account_id AND t.tenant = s.tenant) AS hit FROM candidate s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'candidate.current_location_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.current_location_id AS v, EXISTS (SELECT 1 FROM common_location t WHERE t.id = s.current_location_id AND t.tenant = s.tenant) AS hit FROM candidate s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'candidate_extension.candidate_owner_ids elements' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.v, EXISTS (SELECT 1 FROM user_account t WHERE t.id = s.v AND t.tenant = s.tenant) AS hit FROM (SELECT tenant, unnest(candidate_owner_ids) AS v FROM candidate_extension) s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'position_candidate.candidate_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.candidate_id AS v, EXISTS (SELECT 1 FROM candidate t WHERE t.id = s.candidate_id AND t.tenant = s.tenant) AS hit FROM position_candidate s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'offer.position_candidate_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.position_candidate_id AS v, EXISTS (SELECT 1 FROM position_candidate t WHERE t.id = s.position_candidate_id AND t.tenant = s.tenant) AS hit FROM offer s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'offer_personal_info.offer_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.offer_id AS v, EXISTS (SELECT 1 FROM offer t WHERE t.id = s.offer_id AND t.tenant = s.tenant) AS hit FROM offer_personal_info s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'configurable_form_core_field_value.entity_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.entity_id AS v, EXISTS (SELECT 1 FROM candidate t WHERE t.id = s.entity_id AND t.tenant = s.tenant) AS hit FROM configurable_form_core_field_value s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'user_primary_brand.primary_brand_id' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.primary_brand_id AS v, EXISTS (SELECT 1 FROM team_group t WHERE t.id = s.primary_brand_id AND t.tenant = s.tenant) AS hit FROM user_primary_brand s) x WHERE v IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'common_location.country_code' AS ref, tenant, count(*) AS "references", count(*) FILTER (WHERE NOT hit) AS dangling
FROM (SELECT s.tenant, s.country_code AS v, EXISTS (SELECT 1 FROM country t WHERE t.code = s.country_code) AS hit FROM common_location s) x WHERE v IS NOT NULL GROUP BY tenant
