-- Postcode quality and constituency coverage per postcode area.
WITH st AS (
  SELECT lower(replace(regexp_replace(d.pcd, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd, bool_or(a.ons_code_7 IS NOT NULL) AS hc
  FROM postcode_directory d
  LEFT JOIN (SELECT DISTINCT ons_code_7 FROM constituency_areas WHERE ons_code_7 IS NOT NULL) a
    ON d.pcon = a.ons_code_7
  GROUP BY 1
),
rows AS (
  SELECT contact_id,
         regexp_extract(upper(regexp_replace(postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^[A-Z]*', 0) AS area,
         lower(replace(regexp_replace(postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd
  FROM addresses WHERE postal_code IS NOT NULL
)
SELECT area, CAST(count(*) AS BIGINT) AS addresses, CAST(count(st.hc) AS BIGINT) AS known,
       CAST(count(*) FILTER (WHERE st.hc) AS BIGINT) AS matched, CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts
FROM rows LEFT JOIN st ON rows.pcd = st.pcd
GROUP BY area
