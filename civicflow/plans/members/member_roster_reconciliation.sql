-- CRM member status against the members API.
WITH records AS (
  SELECT CAST(json_extract(body, '$.value.id') AS BIGINT) AS member_id,
         json_extract_string(body, '$.value.nameDisplayAs') AS name_display,
         json_extract_string(body, '$.value.nameListAs') AS name_list,
         json_extract_string(body, '$.value.gender') AS gender,
         TRY_CAST(json_extract(body, '$.value.latestParty.id') AS BIGINT) AS party_id,
         json_extract_string(body, '$.value.latestParty.name') AS party_name,
         json_extract_string(body, '$.value.latestParty.abbreviation') AS party_abbreviation,
         CASE WHEN TRY_CAST(json_extract(body, '$.value.latestHouseMembership.house') AS INTEGER) = 1
              THEN 'Commons' ELSE 'Lords' END AS house,
         json_extract_string(body, '$.value.latestHouseMembership.membershipFrom') AS membership_from,
         json_extract_string(body, '$.value.latestHouseMembership.membershipEndDate') AS membership_end_date,
         CASE WHEN json_extract_string(body, '$.value.latestHouseMembership.membershipEndDate') IS NULL
              THEN 'active' ELSE 'former' END AS status
  FROM (SELECT id, member_id, fetched_at, body FROM responses
  WHERE endpoint = 'member' AND status = 200 AND json_valid(body) AND json_type(body, '$.value') = 'OBJECT' AND json_type(body, '$.value.id') IN ('UBIGINT', 'BIGINT') AND member_id IS NOT NULL 
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY fetched_at DESC, id DESC) = 1)
),
crm AS (
  SELECT (CASE WHEN TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS BIGINT) END) AS member_id, mf.entity_id,
         lower(regexp_replace(mf.active_or_former_member__64, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS crm_status
  FROM member_fields mf
  WHERE EXISTS (SELECT 1 FROM contacts c WHERE c.id = mf.entity_id AND c.is_deleted = 0)
),
crm2 AS (SELECT * FROM crm WHERE member_id IS NOT NULL),
j AS (
  SELECT coalesce(c.member_id, r.member_id) AS member_id, c.entity_id, c.crm_status, r.status AS api_status
  FROM crm2 c FULL OUTER JOIN records r ON c.member_id = r.member_id
),
i AS (
  SELECT *, CASE
    WHEN entity_id IS NULL AND api_status = 'active' THEN 'missing_in_crm'
    WHEN entity_id IS NOT NULL AND api_status IS NULL THEN 'not_fetched'
    WHEN crm_status = 'active' AND api_status = 'former' THEN 'crm_active_api_former'
    WHEN crm_status = 'former' AND api_status = 'active' THEN 'crm_former_api_active' END AS issue
  FROM j
)
SELECT DISTINCT member_id, entity_id, issue, crm_status, api_status FROM i WHERE issue IS NOT NULL
