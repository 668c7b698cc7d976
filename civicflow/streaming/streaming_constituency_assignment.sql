-- Distinct (contact, constituency) pairs reached by eligible addresses.
WITH lk AS (
  SELECT lower(replace(regexp_replace(d.pcd, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd, a.entity_id FROM postcode_directory d JOIN constituency_areas a ON d.pcon = a.ons_code_7
)
SELECT DISTINCT a.contact_id, lk.entity_id
FROM addresses a JOIN lk ON lower(replace(regexp_replace(a.postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) = lk.pcd
WHERE a.postal_code IS NOT NULL AND NOT starts_with(upper(a.postal_code), 'SW1')
