-- Distinct (normalised postcode, constituency contact) pairs.
SELECT DISTINCT
  lower(replace(regexp_replace(d.pcd, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd,
  a.entity_id
FROM postcode_directory d
JOIN constituency_areas a ON d.pcon = a.ons_code_7
