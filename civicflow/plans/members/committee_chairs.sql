-- Current committee chairs from each member's latest biography.
WITH bio AS (SELECT id, member_id, fetched_at, body FROM responses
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
)
SELECT DISTINCT member_id, name AS committee, start_date FROM titled
WHERE kind = 'committee' AND additional_info = 'Chaired' AND end_date IS NULL
