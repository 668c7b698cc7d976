-- Live contacts with eligible addresses, none of which reaches a constituency.
WITH elig AS (
  SELECT a.contact_id, lower(replace(regexp_replace(postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd
  FROM addresses a
  WHERE a.postal_code IS NOT NULL AND NOT starts_with(upper(a.postal_code), 'SW1')
    AND EXISTS (SELECT 1 FROM contacts c WHERE c.id = a.contact_id AND c.is_deleted = 0)
),
st AS (
  SELECT lower(replace(regexp_replace(d.pcd, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd, bool_or(a.ons_code_7 IS NOT NULL) AS hc
  FROM postcode_directory d
  LEFT JOIN (SELECT DISTINCT ons_code_7 FROM constituency_areas WHERE ons_code_7 IS NOT NULL) a
    ON d.pcon = a.ons_code_7
  GROUP BY 1
),
per AS (
  SELECT e.contact_id, count(*) AS n, bool_or(coalesce(st.hc, false)) AS matched,
         bool_or(st.pcd IS NOT NULL) AS known, bool_and(e.pcd = '') AS all_empty
  FROM elig e LEFT JOIN st ON e.pcd = st.pcd
  GROUP BY e.contact_id
)
SELECT contact_id,
       CASE WHEN all_empty THEN 'empty' WHEN NOT known THEN 'unknown_postcode' ELSE 'no_constituency' END AS reason,
       CAST(n AS BIGINT) AS n_addresses
FROM per WHERE NOT matched
