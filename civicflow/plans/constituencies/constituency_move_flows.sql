-- Contacts moving between each pair of constituencies.
WITH elig AS (
  SELECT id, contact_id, postal_code,
         lower(replace(regexp_replace(postal_code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS npc
  FROM addresses
  WHERE postal_code IS NOT NULL AND NOT starts_with(upper(postal_code), 'SW1')
),
lk AS (
  SELECT lower(replace(regexp_replace(d.pcd, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', '')) AS pcd, a.entity_id
  FROM postcode_directory d JOIN constituency_areas a ON d.pcon = a.ons_code_7
),
asg AS (
  SELECT e.id AS address_id, e.contact_id AS contact_id_a, lk.entity_id AS contact_id_b
  FROM elig e JOIN lk ON e.npc = lk.pcd
),
pairs AS (SELECT DISTINCT contact_id_a, contact_id_b FROM asg),
cur AS (SELECT contact_id_a, contact_id_b FROM relationships WHERE relationship_type_id = 16 AND is_active = 1),
marked AS (
  SELECT r.*,
    (r.relationship_type_id = 16 AND r.is_active = 1
      AND EXISTS (SELECT 1 FROM pairs p WHERE p.contact_id_a = r.contact_id_a)
      AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.contact_id_a = r.contact_id_a AND p.contact_id_b = r.contact_id_b)
    ) AS closing
  FROM relationships r
),
new_pairs AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.contact_id_a = p.contact_id_a AND c.contact_id_b = p.contact_id_b)
),
refreshed AS (
  SELECT id, contact_id_a, contact_id_b, relationship_type_id, start_date,
         CASE WHEN closing THEN DATE '2024-02-01' ELSE end_date END AS end_date,
         CASE WHEN closing THEN 0 ELSE is_active END AS is_active,
         description, is_permission_a_b, is_permission_b_a, case_id,
         CASE WHEN closing THEN 'closed' ELSE 'unchanged' END AS change
  FROM marked
  UNION ALL
  SELECT (SELECT max(id) FROM relationships) + row_number() OVER (ORDER BY contact_id_a, contact_id_b),
         contact_id_a, contact_id_b, 16, DATE '2024-02-01', CAST(NULL AS DATE), 1,
         CAST(NULL AS VARCHAR), 0, 0, CAST(NULL AS BIGINT), 'opened'
  FROM new_pairs
),
closed AS (SELECT DISTINCT contact_id_a, contact_id_b AS from_id FROM refreshed WHERE change = 'closed'),
opened AS (SELECT DISTINCT contact_id_a, contact_id_b AS to_id FROM refreshed WHERE change = 'opened'),
flows AS (
  SELECT from_id, to_id, count(DISTINCT c.contact_id_a) AS contacts
  FROM closed c JOIN opened o ON c.contact_id_a = o.contact_id_a
  GROUP BY from_id, to_id
)
SELECT f.from_id, f.to_id, cf.display_name AS from_name, ct.display_name AS to_name, CAST(f.contacts AS BIGINT) AS contacts
FROM flows f
LEFT JOIN contacts cf ON cf.id = f.from_id
LEFT JOIN contacts ct ON ct.id = f.to_id
