-- Daily peak per host.
WITH lines AS (
  SELECT *, regexp_replace(string_split(report, chr(10))[4], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tl FROM disk_reports
),
fields AS (
  SELECT *, CASE WHEN tl = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array(tl, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') END AS f FROM lines
),
parsed AS (
  SELECT report_id, host, reported_at, received_at, report, f[1] AS device, f[2] AS size, f[3] AS used, f[4] AS free,
         CASE WHEN regexp_full_match(f[5], '[0-9]+%') THEN TRY_CAST(regexp_extract(f[5], '^([0-9]+)%$', 1) AS INTEGER) END AS percent
  FROM fields
),
banded AS (
  SELECT *, CASE WHEN percent >= 80 THEN 'critical' WHEN percent >= 60 THEN 'warn' WHEN percent IS NOT NULL THEN 'ok' END AS band
  FROM parsed
), d AS (
  SELECT host, CAST(timezone('UTC', reported_at) AS DATE) AS day,
         CAST(count(DISTINCT reported_at) AS BIGINT) AS reports,
         CAST(count(DISTINCT CASE WHEN percent IS NOT NULL THEN reported_at END) AS BIGINT) AS parsed,
         max(percent) AS peak
  FROM banded GROUP BY 1, 2
)
SELECT *, CASE WHEN peak >= 80 THEN 'critical' WHEN peak >= 60 THEN 'warn' WHEN peak IS NOT NULL THEN 'ok' END AS band FROM d
