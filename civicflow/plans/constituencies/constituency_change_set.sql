-- Closed and opened rows per move, plus first assignments.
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
cur AS (
  SELECT * FROM relationships
  WHERE relationship_type_id = 16 AND is_active = 1
    AND contact_id_a IN (SELECT contact_id FROM elig)
),
moved AS (
  SELECT c.*, s.contact_id_b AS new_b
  FROM asg s JOIN cur c ON s.contact_id_a = c.contact_id_a
  WHERE s.contact_id_b <> c.contact_id_b
)
SELECT contact_id_a, contact_id_b, CAST(16 AS INTEGER) AS relationship_type_id, start_date,
       DATE '2024-02-01' AS end_date, CAST(0 AS INTEGER) AS is_active, description,
       CAST(0 AS INTEGER) AS is_permission_a_b, CAST(0 AS INTEGER) AS is_permission_b_a,
       CAST(NULL AS BIGINT) AS case_id
FROM moved
UNION ALL
SELECT contact_id_a, new_b, CAST(16 AS INTEGER), DATE '2024-02-01', end_date, CAST(1 AS INTEGER),
       description, CAST(0 AS INTEGER), CAST(0 AS INTEGER), CAST(NULL AS BIGINT)
FROM moved
UNION ALL
SELECT s.contact_id_a, s.contact_id_b, CAST(16 AS INTEGER), DATE '2024-02-01', CAST(NULL AS DATE),
       CAST(1 AS INTEGER), CAST(NULL AS VARCHAR), CAST(0 AS INTEGER), CAST(0 AS INTEGER), CAST(NULL AS BIGINT)
FROM asg s
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.contact_id_a = s.contact_id_a)
