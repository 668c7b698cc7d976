-- Contact entries of active CRM members' latest contact responses.
WITH roster AS (
  SELECT mf.id, mf.entity_id, (CASE WHEN TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS BIGINT) END) AS api_number
  FROM member_fields mf
  WHERE lower(regexp_replace(mf.active_or_former_member__64, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'active'
    AND EXISTS (SELECT 1 FROM contacts c WHERE c.id = mf.entity_id AND c.is_deleted = 0
                AND lower(rtrim(c.contact_sub_type)) = 'member_of_uk_parliament')
),
nums AS (SELECT DISTINCT api_number FROM roster WHERE api_number IS NOT NULL),
l AS (SELECT id, member_id, fetched_at, body FROM responses
  WHERE endpoint = 'contact' AND status = 200 AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY' AND member_id IS NOT NULL AND member_id IN (SELECT api_number FROM nums)
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY fetched_at DESC, id DESC) = 1),
e AS (SELECT member_id, unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS x FROM l)
SELECT member_id AS mp_id,
       json_extract_string(x, '$.type') AS type,
       TRY_CAST(json_extract(x, '$.typeId') AS BIGINT) AS type_id,
       TRY_CAST(json_extract(x, '$.isPreferred') AS BOOLEAN) AS is_preferred,
       TRY_CAST(json_extract(x, '$.isWebAddress') AS BOOLEAN) AS is_web_address,
       json_extract_string(x, '$.line1') AS line1,
       json_extract_string(x, '$.postcode') AS postcode,
       json_extract_string(x, '$.phone') AS phone,
       json_extract_string(x, '$.email') AS email
FROM e
