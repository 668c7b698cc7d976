-- Connected components of live contacts linked by a shared handle or a shared name and postcode.
WITH RECURSIVE live AS (SELECT * FROM contacts WHERE is_deleted = 0),
h AS (
  SELECT s.entity_id AS id, lower(regexp_replace(regexp_replace(s.twitter_handle_9, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '^@', '')) AS k
  FROM social_media s WHERE s.entity_id IN (SELECT id FROM live)
),
np AS (
  SELECT c.id, lower(regexp_replace(c.first_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) || chr(1) || lower(regexp_replace(c.last_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) || chr(1) || lower(regexp_replace(a.postal_code, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g')) AS k
  FROM live c JOIN addresses a ON a.contact_id = c.id
  WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL AND a.postal_code IS NOT NULL AND lower(regexp_replace(a.postal_code, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g')) <> ''
),
keys AS (SELECT DISTINCT 'h' || k AS k, id FROM h WHERE k IS NOT NULL AND k <> '' UNION SELECT DISTINCT 'n' || k, id FROM np),
hub AS (SELECT k, min(id) AS m FROM keys GROUP BY k),
e AS (SELECT DISTINCT keys.id AS a, hub.m AS b FROM keys JOIN hub USING (k) WHERE keys.id <> hub.m),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, r) AS (
  SELECT a, b FROM u UNION SELECT a, a FROM u
  UNION
  SELECT reach.node, u.b FROM reach JOIN u ON reach.r = u.a
),
comp AS (SELECT node, min(r) AS c FROM reach GROUP BY node)
SELECT node AS contact_id, c AS cluster_id, CAST(count(*) OVER (PARTITION BY c) AS BIGINT) AS size FROM comp
