-- Lower-house members with no usable handle.
WITH m AS (SELECT * FROM contacts
  WHERE is_deleted = 0 AND lower(rtrim(contact_sub_type)) = 'member_of_uk_parliament' AND suffix_id = 9),
s AS (
  SELECT entity_id, bool_or(twitter_handle_9 IS NOT NULL AND regexp_replace(twitter_handle_9, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') <> '') AS usable
  FROM social_media GROUP BY entity_id
)
SELECT m.id, m.display_name, CASE WHEN s.entity_id IS NULL THEN 'no_row' ELSE 'blank' END AS reason
FROM m LEFT JOIN s ON s.entity_id = m.id
WHERE s.usable IS NULL OR NOT s.usable
