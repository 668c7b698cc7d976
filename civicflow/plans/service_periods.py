"""Unbroken periods of service, merged from overlapping posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.plans.members import member_posts_held


def _day(c: str) -> Column:
    """The date that the first ten characters of ``c`` spell as ``YYYY-MM-DD``, else null."""
    text = F.substring(c, 1, 10)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def service_periods(posts: DataFrame) -> DataFrame:
    """``(member_id, kind, start_date, end_date, posts)`` for every period without a free day.

    ``posts`` are posts held, as text dates. Repeated rows count once. A null
    end means that the post is still held. Posts without a readable start,
    with an unreadable end, or that end before they start are left out.
    """
    dated = posts.distinct().select("member_id", "kind", _day("start_date").alias("start"), F.col("end_date").isNull().alias("open"), _day("end_date").alias("end"))
    dated = dated.where("start IS NOT NULL AND (open OR end >= start)")
    of_one = Window.partitionBy("member_id", "kind")
    earlier = of_one.orderBy("start", "open", "end").rowsBetween(Window.unboundedPreceding, -1)
    free = ~F.coalesce(F.max("open").over(earlier), F.lit(False)) & (F.col("start") > F.date_add(F.max("end").over(earlier), 1))
    begins = F.coalesce(free, F.lit(False)).cast("int")
    numbered = dated.withColumn("begins", begins).withColumn(
        "period", F.sum("begins").over(of_one.orderBy("start", "open", "end").rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("member_id", "kind", "period").agg(
        F.min("start").alias("start_date"), F.when(~F.max("open"), F.max("end")).alias("end_date"), F.count(F.lit(1)).alias("posts")
    ).drop("period")


def member_service_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which members held government, opposition or committee posts without a break."""
    return service_periods(member_posts_held(spark, tables))
