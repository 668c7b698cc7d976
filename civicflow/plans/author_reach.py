"""Distinct authors over any period, from one stored summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.series import utc_day
from civicflow.plans.posts import author_key
from civicflow.session import run_dir, table

# Sketches of 2**14 registers: a standard error of 0.8%.
REGISTERS_LOG2 = 14


def daily_authors(posts: DataFrame) -> DataFrame:
    """``(day, authors)``: a mergeable sketch of each day's authors. Posts that landed again change nothing."""
    return posts.groupBy(utc_day(F.col("posted_at")).alias("day")).agg(
        F.hll_sketch_agg(author_key(F.col("user_name")), REGISTERS_LOG2).alias("authors")
    )


def authors_in_last_days(summaries: DataFrame, days: int) -> DataFrame:
    """``(day, authors)``: about how many authors posted in the ``days`` calendar days up to each day with posts.

    An author who posts on several days counts once. Only summaries are read.
    """
    until = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return (
        summaries.select(until.alias("day"), "authors").join(summaries.select("day"), "day", "left_semi")
        .groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))
    )


def active_authors_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Authors active in the last 7 and 28 days, for each day with posts. The daily summaries stay stored."""
    path = f"{run_dir(spark, 'active_authors_by_period')}/daily_authors"
    daily_authors(table(spark, tables, "posts")).write.parquet(path)
    summaries = spark.read.parquet(path)
    week, month = (authors_in_last_days(summaries, n).withColumnRenamed("authors", f"authors_{n}") for n in (7, 28))
    return week.join(month, "day")
