-- Rising-band alerts per host in report-time order.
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
), s AS (
  SELECT *, lag(band) OVER w AS prev, row_number() OVER w AS rn
  FROM banded WHERE band IS NOT NULL
  WINDOW w AS (PARTITION BY host ORDER BY reported_at, report_id)
),
r AS (SELECT *, CASE band WHEN 'ok' THEN 0 WHEN 'warn' THEN 1 ELSE 2 END AS br,
             CASE prev WHEN 'ok' THEN 0 WHEN 'warn' THEN 1 WHEN 'critical' THEN 2 END AS pr FROM s)
SELECT DISTINCT ON (host, reported_at) host, reported_at, band, percent FROM r
WHERE band IN ('warn', 'critical') AND (rn = 1 OR br > pr)
ORDER BY host, reported_at, report_id
