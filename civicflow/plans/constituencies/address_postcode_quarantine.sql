-- Addresses with a malformed postcode and the reason.
WITH t AS (
  SELECT id, contact_id, postal_code,
         upper(regexp_replace(regexp_replace(postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g')) AS norm
  FROM addresses
)
SELECT id, contact_id, postal_code,
       CASE WHEN postal_code IS NULL THEN 'null' WHEN norm = '' THEN 'blank' ELSE 'pattern' END AS reason
FROM t
WHERE postal_code IS NULL OR norm = '' OR NOT regexp_full_match(norm, '[A-Z]{1,2}[0-9][0-9A-Z]?[0-9][A-Z]{2}')
