"""Rising disk-band alerts over disk reports read as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators.relational import latest_by
from civicflow.operators.series import utc_day
from civicflow.plans.capacity import capacity_bands, rising_alerts
from civicflow.session import run_dir
from civicflow.sources.buckets import BucketedTable
from civicflow.streaming import BatchIncrements, run_until_caught_up, table_stream

REPORT_COLUMNS = ["host", "report_id", "reported_at", "percent", "band"]


def report_day() -> Column:
    """Day of a report. Reports without a time come before all others."""
    return F.coalesce(utc_day(F.col("reported_at")), F.lit("0001-01-01").cast("date")).alias("day")


def days_to_judge(last_reports: DataFrame, touched: DataFrame) -> DataFrame:
    """``last_reports`` with what to do about each day: ``judged`` or ``carried``.

    ``last_reports`` has one row for each host and day with reports. New
    reports of a day can change the alerts of that day and, through its last
    band, those of the host's next day with reports. Both are judged again.
    Of the day before a judged one only the last report is needed.
    """
    in_order = Window.partitionBy("host").orderBy("day")
    new = last_reports.join(touched.withColumn("_new", F.lit(True)), ["host", "day"], "left")
    judged = new.withColumn("judged", F.coalesce("_new", F.lit(False)) | F.coalesce(F.lag("_new").over(in_order), F.lit(False)))
    carried = ~F.col("judged") & F.coalesce(F.lead("judged").over(in_order), F.lit(False))
    return judged.withColumn("carried", carried).drop("_new")


def capacity_alerts_stream(spark: SparkSession, reports: DataFrame, root: str) -> BucketedTable:
    """Consume ``reports`` (a stream) and keep the alert table under ``root`` current.

    Parsed reports are kept by day, beside a small table of each host's last
    report of each day. A batch reads and judges again only the days that it
    has reports for and the next ones, in report-time order, so a late report
    changes the alerts as if it had arrived in order.
    """
    history = BatchIncrements(spark, f"{root}/history")
    last_reports = BucketedTable(spark, f"{root}/last-reports", "host")
    alerts = BucketedTable(spark, f"{root}/alerts", ["host", "day"])

    def reports_of(days: DataFrame) -> DataFrame:
        return history.read().join(days, ["host", "day"], "left_semi").select(*REPORT_COLUMNS, "day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts.has_tag(str(batch_id)):
            return
        parsed = capacity_bands(batch).where("band IS NOT NULL AND host IS NOT NULL").select(*REPORT_COLUMNS, report_day())
        if parsed.isEmpty():
            return
        touched = history.write(parsed, batch_id, "day").select("host", "day").distinct()
        of_hosts = last_reports.read(touched)
        last = latest_by(reports_of(touched), ["host", "day"], ["reported_at", "report_id"]).select(*REPORT_COLUMNS, "day")
        if of_hosts is not None:
            last = of_hosts.join(touched, ["host", "day"], "left_anti").select(*last.columns).unionByName(last)
        last = last.checkpoint()
        last_reports.replace(last)

        days = days_to_judge(last, touched).checkpoint()
        judged = days.where("judged").select("host", "day")
        needed = reports_of(judged).unionByName(days.where("carried").select(*REPORT_COLUMNS, "day"))
        found = rising_alerts(needed.drop("day")).withColumn("day", report_day())
        alerts.replace(found.join(judged, ["host", "day"], "left_semi"), judged, tag=str(batch_id))

    run_until_caught_up(reports, f"{root}/_checkpoint", handle)
    return alerts


def streaming_capacity_alerts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Rising-band alerts over the disk reports consumed as a stream."""
    root = root or run_dir(spark, "streaming_capacity_alerts")
    alerts = capacity_alerts_stream(spark, table_stream(spark, tables, "disk_reports"), root)
    current = alerts.read()
    if current is None:
        return spark.createDataFrame([], "host string, reported_at timestamp, band string, percent int")
    return current.select("host", "reported_at", "band", "percent")
