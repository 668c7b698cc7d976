"""Disk capacity of a server fleet, from landed disk reports.

Reports arrive late and sometimes twice; all time logic uses the time a
report was taken (``reported_at``), never arrival order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.disk import (
    CRITICAL_PERCENT, ROOT_LINE, WARN_PERCENT, band, band_rank, field, report_fields, use_percent,
)
from civicflow.operators.relational import latest_by
from civicflow.operators.series import utc_day, with_previous
from civicflow.session import table

FORECAST_ORIGIN = datetime(2023, 1, 1, tzinfo=timezone.utc)
SILENCE_HOURS = 24
LATE_SECONDS = 3600
MICROS_PER_DAY = 86_400_000_000


def capacity_bands(reports: DataFrame, warn: int = WARN_PERCENT, critical: int = CRITICAL_PERCENT,
                   line: int = ROOT_LINE) -> DataFrame:
    """Add ``device, size, used, free, percent, band`` parsed from each report's root line."""
    return (
        reports.withColumn("_f", report_fields(F.col("report"), line))
        .withColumn("device", field(F.col("_f"), 1))
        .withColumn("size", field(F.col("_f"), 2))
        .withColumn("used", field(F.col("_f"), 3))
        .withColumn("free", field(F.col("_f"), 4))
        .withColumn("percent", use_percent(field(F.col("_f"), 5)))
        .withColumn("band", band(F.col("percent"), warn, critical))
        .drop("_f")
    )


def disk_report_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Every disk report parsed into size, used, free and percent, with its alert band."""
    parsed = capacity_bands(table(spark, tables, "disk_reports"))
    return parsed.select("report_id", "host", "reported_at", "device", "size", "used", "free", "percent", "band")


def disk_capacity_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each host's latest report (ties to the larger id), parsed and banded."""
    reports = table(spark, tables, "disk_reports").select("host", "report_id", "reported_at", "report")
    latest = capacity_bands(latest_by(reports, ["host"], ["reported_at", "report_id"]))
    return latest.select("host", "report_id", "reported_at", "size", "used", "free", "percent", "band")


def band_changes(parsed: DataFrame) -> DataFrame:
    """Reports with a band, each with ``previous`` = ``{v: band of the host's previous such report}``.

    Hosts are split by day, so a host sending a large share of all reports
    does not run in one task.
    """
    banded = parsed.where(F.col("band").isNotNull()).select("host", "report_id", "reported_at", "percent", "band")
    return with_previous(banded, ["host"], ["reported_at", "report_id"], F.col("band"), utc_day(F.col("reported_at")))


def band_history(parsed: DataFrame) -> DataFrame:
    """The moments each host's band changed, and its first banded report."""
    changes = band_changes(parsed)
    changed = F.col("previous").isNull() | (F.col("previous.v") != F.col("band"))
    return changes.where(changed).select(
        "host", "reported_at", F.col("previous.v").alias("previous_band"), "band", "percent"
    )


def capacity_band_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per host, the moments its disk band changed."""
    return band_history(capacity_bands(table(spark, tables, "disk_reports")))


def rising_alerts(parsed: DataFrame) -> DataFrame:
    """Reports in warn or critical whose band ranks above the previous one, or that are a host's first."""
    changes = band_changes(parsed)
    rising = F.col("previous").isNull() | (band_rank(F.col("band")) > band_rank(F.col("previous.v")))
    return changes.where(F.col("band").isin("warn", "critical") & rising).select(
        "host", "reported_at", "band", "percent"
    ).dropDuplicates(["host", "reported_at"])


def daily_peak(parsed: DataFrame) -> DataFrame:
    """Per host and UTC day: distinct report times, those parsed, the peak percent and its band."""
    return parsed.groupBy("host", utc_day(F.col("reported_at")).alias("day")).agg(
        F.count_distinct("reported_at").cast("bigint").alias("reports"),
        F.count_distinct(F.when(F.col("percent").isNotNull(), F.col("reported_at"))).cast("bigint").alias("parsed"),
        F.max("percent").alias("peak"),
    ).withColumn("band", band(F.col("peak")))


def capacity_daily_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Daily peak disk usage per host with report counts."""
    return daily_peak(capacity_bands(table(spark, tables, "disk_reports")))


def silent(reports: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Hosts whose last report is more than ``hours`` before the fleet's latest report."""
    per_host = reports.groupBy("host").agg(F.max("reported_at").alias("last_reported_at"))
    fleet_last = per_host.agg(F.unix_micros(F.max("last_reported_at"))).first()[0]
    if fleet_last is None:
        return per_host.select("host", "last_reported_at", F.lit(None).cast("bigint").alias("hours_silent")).limit(0)
    gap = F.lit(fleet_last) - F.unix_micros("last_reported_at")
    return per_host.where(gap > F.lit(hours * 3_600_000_000)).select(
        "host", "last_reported_at", F.floor(gap / F.lit(3_600_000_000)).cast("bigint").alias("hours_silent")
    )


def silent_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts that stopped reporting more than a day before the fleet's latest report."""
    return silent(table(spark, tables, "disk_reports"))


def delivery_audit(reports: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per host: reports, late deliveries, repeated deliveries and the worst delay in whole seconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("reported_at")
    per_report = reports.groupBy("host", "reported_at", "report").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(delay > F.lit(late_seconds * 1_000_000), F.lit(1))).alias("_late"),
        F.max(F.floor(delay / F.lit(1_000_000))).alias("_delay"),
    )
    return per_report.groupBy("host").agg(
        F.sum("_n").cast("bigint").alias("reports"),
        F.sum("_late").cast("bigint").alias("late"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.max("_delay").cast("bigint").alias("max_delay_seconds"),
    )


def late_report_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per host, reports that arrived late or twice, and the worst delay."""
    return delivery_audit(table(spark, tables, "disk_reports"))


def fill_forecast(parsed: DataFrame, critical: int = CRITICAL_PERCENT, origin: datetime = FORECAST_ORIGIN) -> DataFrame:
    """Per host, a least-squares line of percent over days and the days left until ``critical``."""
    origin_us = int(origin.timestamp() * 1_000_000)
    points = parsed.where(F.col("percent").isNotNull()).select(
        "host", "reported_at", F.col("percent").cast("double").alias("y")
    ).distinct().withColumn("x", (F.unix_micros("reported_at") - F.lit(origin_us)) / F.lit(float(MICROS_PER_DAY)))
    fit = points.groupBy("host").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("a"),
        F.max("x").alias("x_last"),
    )
    fitted = F.col("a") + F.col("b") * F.col("x_last")
    return fit.select(
        "host", "n", F.col("b").alias("slope_per_day"), fitted.alias("fitted_now"),
    ).withColumn(
        "days_to_80",
        F.when((F.col("slope_per_day") > 0) & (F.col("fitted_now") < critical),
               (F.lit(float(critical)) - F.col("fitted_now")) / F.col("slope_per_day"))
        .when(F.col("fitted_now") >= critical, F.lit(0.0)),
    )


def disk_fill_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Per host, the linear trend of disk usage and the days left until 80%."""
    return fill_forecast(capacity_bands(table(spark, tables, "disk_reports")))


def usage_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per host: exact count and approximate median and 95th percentile of percent.

    ``percentile_approx`` keeps a mergeable sketch per task, with rank error
    about ``n / accuracy``.
    """
    values = parsed.where(F.col("percent").isNotNull())
    q = F.percentile_approx("percent", [0.5, 0.95], accuracy)
    return values.groupBy("host").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "host", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95")
    )


def approx_disk_usage_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile of disk usage per host."""
    return usage_quantiles(capacity_bands(table(spark, tables, "disk_reports")))
