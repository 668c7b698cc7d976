-- Active CRM members with numeric API numbers.
WITH roster AS (
  SELECT mf.id, mf.entity_id, (CASE WHEN TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(mf.parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS BIGINT) END) AS api_number
  FROM member_fields mf
  WHERE lower(regexp_replace(mf.active_or_former_member__64, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'active'
    AND EXISTS (SELECT 1 FROM contacts c WHERE c.id = mf.entity_id AND c.is_deleted = 0
                AND lower(rtrim(c.contact_sub_type)) = 'member_of_uk_parliament')
)
SELECT id, entity_id, api_number FROM roster
