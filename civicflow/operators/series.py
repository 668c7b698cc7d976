"""The previous row of each key in an ordered series, without one task per key.

A plain ``lag`` window puts every row of a key into one task; a host or
member holding a third of all rows would then run alone. Here rows are
windowed per ``(key, bucket)`` (a bucket is, say, the day of the row), and
the first row of each bucket takes its predecessor from a small table of
each bucket's last row, itself windowed per key over buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    prev_col: str = "previous",
) -> DataFrame:
    """Add ``prev_col``: a struct ``{v}`` holding the previous row's ``value``, or null for a first row.

    ``order`` must sort rows within a key; ``bucket`` must be monotone in
    that order (each bucket's rows come after the previous bucket's).
    Wrapping the value in a struct tells "no previous row" apart from "the
    previous value was null".
    """
    keys, order = list(keys), list(order)
    t = df.withColumn("_bucket", bucket).withColumn("_v", F.struct(value.alias("v")))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    t = t.withColumn("_prev_in", F.lag("_v").over(w_in)).withColumn("_rn", F.row_number().over(w_in))

    last = t.groupBy(*keys, "_bucket").agg(
        F.max_by("_v", F.struct(*[F.col(o) for o in order])).alias("_last")
    )
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).select(*keys, "_bucket", "_carry")

    out = t.join(carry, [*keys, "_bucket"], "left").withColumn(
        prev_col, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
    )
    return out.drop("_bucket", "_v", "_prev_in", "_rn", "_carry")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
