-- NULL, empty and blank-padded values of every column of the landed tables.
SELECT 'candidate' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "first_name" IS NULL) AS nulls, count(*) FILTER (WHERE "first_name" = '') AS empties, count(*) FILTER (WHERE "first_name" <> '' AND regexp_matches("first_name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'middle_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "middle_name" IS NULL) AS nulls, count(*) FILTER (WHERE "middle_name" = '') AS empties, count(*) FILTER (WHERE "middle_name" <> '' AND regexp_matches("middle_name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "last_name" IS NULL) AS nulls, count(*) FILTER (WHERE "last_name" = '') AS empties, count(*) FILTER (WHERE "last_name" <> '' AND regexp_matches("last_name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'gender_title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gender_title" IS NULL) AS nulls, count(*) FILTER (WHERE "gender_title" = '') AS empties, count(*) FILTER (WHERE "gender_title" <> '' AND regexp_matches("gender_title", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'male' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "male" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'maritalstatus' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "maritalstatus" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'date_of_birth' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "date_of_birth" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'phone2' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "phone2" IS NULL) AS nulls, count(*) FILTER (WHERE "phone2" = '') AS empties, count(*) FILTER (WHERE "phone2" <> '' AND regexp_matches("phone2", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "email" IS NULL) AS nulls, count(*) FILTER (WHERE "email" = '') AS empties, count(*) FILTER (WHERE "email" <> '' AND regexp_matches("email", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'user_account_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "user_account_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate
UNION ALL
SELECT 'candidate' AS table_name, 'current_location_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "current_location_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate
UNION ALL
SELECT 'candidate_extension' AS table_name, 'candidate_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "candidate_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate_extension
UNION ALL
SELECT 'candidate_extension' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM candidate_extension
UNION ALL
SELECT 'candidate_extension' AS table_name, 'candidate_owner_ids' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "candidate_owner_ids" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM candidate_extension
UNION ALL
SELECT 'user_account' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS nulls, count(*) FILTER (WHERE "name" = '') AS empties, count(*) FILTER (WHERE "name" <> '' AND regexp_matches("name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "first_name" IS NULL) AS nulls, count(*) FILTER (WHERE "first_name" = '') AS empties, count(*) FILTER (WHERE "first_name" <> '' AND regexp_matches("first_name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM user_account
UNION ALL
SELECT 'user_account' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "last_name" IS NULL) AS nulls, count(*) FILTER (WHERE "last_name" = '') AS empties, count(*) FILTER (WHERE "last_name" <> '' AND regexp_matches("last_name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM user_account
UNION ALL
SELECT 'position_candidate' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM position_candidate
UNION ALL
SELECT 'position_candidate' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM position_candidate
UNION ALL
SELECT 'position_candidate' AS table_name, 'candidate_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "candidate_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM position_candidate
UNION ALL
SELECT 'offer' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM offer
UNION ALL
SELECT 'offer' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM offer
UNION ALL
SELECT 'offer' AS table_name, 'position_candidate_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "position_candidate_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM offer
UNION ALL
SELECT 'offer_personal_info' AS table_name, 'offer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "offer_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM offer_personal_info
UNION ALL
SELECT 'offer_personal_info' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM offer_personal_info
UNION ALL
SELECT 'offer_personal_info' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "start_date" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM offer_personal_info
UNION ALL
SELECT 'user_primary_brand' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "user_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM user_primary_brand
UNION ALL
SELECT 'user_primary_brand' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM user_primary_brand
UNION ALL
SELECT 'user_primary_brand' AS table_name, 'primary_brand_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "primary_brand_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM user_primary_brand
UNION ALL
SELECT 'team_group' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM team_group
UNION ALL
SELECT 'team_group' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM team_group
UNION ALL
SELECT 'team_group' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS nulls, count(*) FILTER (WHERE "name" = '') AS empties, count(*) FILTER (WHERE "name" <> '' AND regexp_matches("name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM team_group
UNION ALL
SELECT 'team_group' AS table_name, 'group_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "group_type" IS NULL) AS nulls, count(*) FILTER (WHERE "group_type" = '') AS empties, count(*) FILTER (WHERE "group_type" <> '' AND regexp_matches("group_type", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM team_group
UNION ALL
SELECT 'common_location' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'address_line1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "address_line1" IS NULL) AS nulls, count(*) FILTER (WHERE "address_line1" = '') AS empties, count(*) FILTER (WHERE "address_line1" <> '' AND regexp_matches("address_line1", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'address_line2' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "address_line2" IS NULL) AS nulls, count(*) FILTER (WHERE "address_line2" = '') AS empties, count(*) FILTER (WHERE "address_line2" <> '' AND regexp_matches("address_line2", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'district' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "district" IS NULL) AS nulls, count(*) FILTER (WHERE "district" = '') AS empties, count(*) FILTER (WHERE "district" <> '' AND regexp_matches("district", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "city" IS NULL) AS nulls, count(*) FILTER (WHERE "city" = '') AS empties, count(*) FILTER (WHERE "city" <> '' AND regexp_matches("city", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state" IS NULL) AS nulls, count(*) FILTER (WHERE "state" = '') AS empties, count(*) FILTER (WHERE "state" <> '' AND regexp_matches("state", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'post_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "post_code" IS NULL) AS nulls, count(*) FILTER (WHERE "post_code" = '') AS empties, count(*) FILTER (WHERE "post_code" <> '' AND regexp_matches("post_code", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'common_location' AS table_name, 'country_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "country_code" IS NULL) AS nulls, count(*) FILTER (WHERE "country_code" = '') AS empties, count(*) FILTER (WHERE "country_code" <> '' AND regexp_matches("country_code", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM common_location
UNION ALL
SELECT 'country' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "code" IS NULL) AS nulls, count(*) FILTER (WHERE "code" = '') AS empties, count(*) FILTER (WHERE "code" <> '' AND regexp_matches("code", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM country
UNION ALL
SELECT 'country' AS table_name, 'system_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "system_name" IS NULL) AS nulls, count(*) FILTER (WHERE "system_name" = '') AS empties, count(*) FILTER (WHERE "system_name" <> '' AND regexp_matches("system_name", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM country
UNION ALL
SELECT 'configurable_form_core_field_value' AS table_name, 'entity_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "entity_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM configurable_form_core_field_value
UNION ALL
SELECT 'configurable_form_core_field_value' AS table_name, 'tenant' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "tenant" IS NULL) AS nulls, count(*) FILTER (WHERE "tenant" = '') AS empties, count(*) FILTER (WHERE "tenant" <> '' AND regexp_matches("tenant", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM configurable_form_core_field_value
UNION ALL
SELECT 'configurable_form_core_field_value' AS table_name, 'field_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "field_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM configurable_form_core_field_value
UNION ALL
SELECT 'configurable_form_core_field_value' AS table_name, 'field_value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "field_value" IS NULL) AS nulls, count(*) FILTER (WHERE "field_value" = '') AS empties, count(*) FILTER (WHERE "field_value" <> '' AND regexp_matches("field_value", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM configurable_form_core_field_value
UNION ALL
SELECT 'function_invocations' AS table_name, 'invocation_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "invocation_id" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'function' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "function" IS NULL) AS nulls, count(*) FILTER (WHERE "function" = '') AS empties, count(*) FILTER (WHERE "function" <> '' AND regexp_matches("function", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'request_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "request_id" IS NULL) AS nulls, count(*) FILTER (WHERE "request_id" = '') AS empties, count(*) FILTER (WHERE "request_id" <> '' AND regexp_matches("request_id", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'attempt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "attempt" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'enqueued_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "enqueued_at" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'started_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "started_at" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'duration_ms' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "duration_ms" IS NULL) AS nulls, 0 AS empties, 0 AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'payload' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "payload" IS NULL) AS nulls, count(*) FILTER (WHERE "payload" = '') AS empties, count(*) FILTER (WHERE "payload" <> '' AND regexp_matches("payload", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM function_invocations
UNION ALL
SELECT 'function_invocations' AS table_name, 'error' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "error" IS NULL) AS nulls, count(*) FILTER (WHERE "error" = '') AS empties, count(*) FILTER (WHERE "error" <> '' AND regexp_matches("error", '^[ \t\r\n]|[ \t\r\n]$')) AS padded FROM function_invocations
