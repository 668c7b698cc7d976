-- Least-squares trend of disk usage per host and days left until 80%.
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
),
pts AS (
  SELECT DISTINCT host, reported_at, CAST(percent AS DOUBLE) AS y FROM banded WHERE percent IS NOT NULL
),
xy AS (SELECT host, y, (epoch_us(reported_at) - epoch_us(TIMESTAMPTZ '2023-01-01 00:00:00+00')) / 86400000000.0 AS x FROM pts),
fit AS (SELECT host, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS x_last FROM xy GROUP BY host),
f2 AS (SELECT host, CAST(n AS BIGINT) AS n, b AS slope_per_day, a + b * x_last AS fitted_now FROM fit)
SELECT *, CASE WHEN slope_per_day > 0 AND fitted_now < 80 THEN (80 - fitted_now) / slope_per_day
               WHEN fitted_now >= 80 THEN 0.0 END AS days_to_80
FROM f2
