-- Member custom-field rows with problems.
WITH t AS (SELECT *, (CASE WHEN TRY_CAST(regexp_replace(parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) = floor(TRY_CAST(regexp_replace(parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(regexp_replace(parliament_api_number_68, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS BIGINT) END) AS n, lower(regexp_replace(active_or_former_member__64, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s FROM member_fields),
h AS (SELECT n, count(*) AS holders FROM t WHERE n IS NOT NULL GROUP BY n),
p AS (
  SELECT t.id, t.entity_id, t.parliament_api_number_68, t.active_or_former_member__64,
         concat_ws(',',
           CASE WHEN t.n IS NULL THEN 'api_number' END,
           CASE WHEN t.s IS NULL OR t.s NOT IN ('active', 'former') THEN 'status' END,
           CASE WHEN h.holders > 1 THEN 'duplicate_number' END) AS problems
  FROM t LEFT JOIN h ON t.n = h.n
)
SELECT * FROM p WHERE problems <> ''
