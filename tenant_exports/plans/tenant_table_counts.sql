-- Rows per table and tenant.
SELECT 'candidate' AS table_name, tenant, count(*) AS row_count FROM candidate GROUP BY tenant
UNION ALL
SELECT 'candidate_extension' AS table_name, tenant, count(*) AS row_count FROM candidate_extension GROUP BY tenant
UNION ALL
SELECT 'user_account' AS table_name, tenant, count(*) AS row_count FROM user_account GROUP BY tenant
UNION ALL
SELECT 'position_candidate' AS table_name, tenant, count(*) AS row_count FROM position_candidate GROUP BY tenant
UNION ALL
SELECT 'offer' AS table_name, tenant, count(*) AS row_count FROM offer GROUP BY tenant
UNION ALL
SELECT 'offer_personal_info' AS table_name, tenant, count(*) AS row_count FROM offer_personal_info GROUP BY tenant
UNION ALL
SELECT 'user_primary_brand' AS table_name, tenant, count(*) AS row_count FROM user_primary_brand GROUP BY tenant
UNION ALL
SELECT 'team_group' AS table_name, tenant, count(*) AS row_count FROM team_group GROUP BY tenant
UNION ALL
SELECT 'common_location' AS table_name, tenant, count(*) AS row_count FROM common_location GROUP BY tenant
UNION ALL
SELECT 'configurable_form_core_field_value' AS table_name, tenant, count(*) AS row_count FROM configurable_form_core_field_value GROUP BY tenant
