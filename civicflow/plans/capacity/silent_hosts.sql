-- Hosts silent for more than 24 hours before the fleet's latest report.
WITH h AS (SELECT host, max(reported_at) AS last_reported_at FROM disk_reports GROUP BY host),
f AS (SELECT max(reported_at) AS fleet_last FROM disk_reports)
SELECT host, last_reported_at, CAST(floor((epoch_us(fleet_last) - epoch_us(last_reported_at)) / 3600000000) AS BIGINT) AS hours_silent
FROM h, f WHERE epoch_us(fleet_last) - epoch_us(last_reported_at) > 24 * 3600000000
