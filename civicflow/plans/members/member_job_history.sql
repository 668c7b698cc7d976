-- Distinct job rows of active CRM members with dense ids.
WITH roster AS (
  SELECT mf.id, mf.entity_id, (CASE WHEN TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS BIGINT) END) AS api_number
  FROM member_fields mf
  WHERE lower(regexp_replace(mf.active_or_former_member__64, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'active'
    AND EXISTS (SELECT 1 FROM contacts c WHERE c.id = mf.entity_id AND c.is_deleted = 0
                AND lower(rtrim(c.contact_sub_type)) = 'member_of_uk_parliament')
), bio AS (SELECT id, member_id, fetched_at, body FROM responses
  WHERE endpoint = 'biography' AND status = 200 AND json_valid(body) AND json_type(body, '$.value') = 'OBJECT' AND member_id IS NOT NULL 
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY fetched_at DESC, id DESC) = 1),
lists AS (
  SELECT member_id, 'government' AS kind, unnest(CAST(coalesce(json_extract(body, '$.value.governmentPosts'), '[]') AS JSON[])) AS p FROM bio
  UNION ALL
  SELECT member_id, 'opposition', unnest(CAST(coalesce(json_extract(body, '$.value.oppositionPosts'), '[]') AS JSON[])) FROM bio
  UNION ALL
  SELECT member_id, 'committee', unnest(CAST(coalesce(json_extract(body, '$.value.committeeMemberships'), '[]') AS JSON[])) FROM bio
),
held AS (
  SELECT member_id, kind,
         json_extract_string(p, '$.name') AS name,
         TRY_CAST(json_extract(p, '$.house') AS INTEGER) AS house,
         json_extract_string(p, '$.startDate') AS start_date,
         json_extract_string(p, '$.endDate') AS end_date,
         json_extract_string(p, '$.additionalInfo') AS additional_info
  FROM lists
),
titled AS (
  SELECT *,
    CASE WHEN additional_info = 'Chaired'
         THEN replace(CASE WHEN contains(name, 'Committee') THEN 'Member of ' || name ELSE name END, 'Member of ', 'Chair of ')
         ELSE CASE WHEN contains(name, 'Committee') THEN 'Member of ' || name ELSE name END END AS title
  FROM held
),
jobs AS (
  SELECT DISTINCT r.entity_id, t.title AS job_title_11, t.start_date AS start_date_12, t.end_date AS end_date_13,
         t.additional_info AS employer_govt_dept_committee_etc_14
  FROM titled t JOIN roster r ON r.api_number = t.member_id
)
SELECT CAST(row_number() OVER (ORDER BY entity_id NULLS LAST, job_title_11 NULLS LAST, start_date_12 NULLS LAST,
                               end_date_13 NULLS LAST, employer_govt_dept_committee_etc_14 NULLS LAST) AS BIGINT) AS id,
       *, CAST(NULL AS VARCHAR) AS is_current_job_67, CAST(NULL AS VARCHAR) AS frontbench_job_69
FROM jobs
