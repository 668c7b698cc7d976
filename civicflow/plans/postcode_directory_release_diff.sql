-- Postcodes that appeared, changed constituency or were terminated, with the contacts living there.
WITH living AS (
  SELECT lower(replace(regexp_replace(postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS npc, count(DISTINCT contact_id) AS contacts
  FROM addresses WHERE postal_code IS NOT NULL AND NOT starts_with(upper(postal_code), 'SW1') GROUP BY 1
),
changes AS (
  SELECT n.pcd, 'appeared' AS change, NULL AS old_pcon, n.pcon AS new_pcon
  FROM postcode_directory_next n WHERE n.pcd NOT IN (SELECT pcd FROM postcode_directory)
  UNION ALL
  SELECT o.pcd, 'changed', o.pcon, n.pcon FROM postcode_directory o JOIN postcode_directory_next n USING (pcd)
  WHERE o.pcon IS DISTINCT FROM n.pcon
  UNION ALL
  SELECT o.pcd, 'terminated', o.pcon, n.pcon FROM postcode_directory o LEFT JOIN postcode_directory_next n USING (pcd)
  WHERE o.doterm IS NULL AND (n.pcd IS NULL OR n.doterm IS NOT NULL)
)
SELECT c.pcd, c.change, c.old_pcon, c.new_pcon, coalesce(l.contacts, 0) AS contacts
FROM changes c LEFT JOIN living l ON l.npc = lower(replace(regexp_replace(c.pcd, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', ''))
