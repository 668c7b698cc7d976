"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each ``group``: those with the smallest hashes of ``key``.

    The choice is the same on every run. Groups are the few values of a label.
    Their sizes tell below which hash about twice the wanted rows lie, and only
    these rows are ranked, so a large group is never gathered. Rows without a
    group are left out.
    """
    place = F.xxhash64(key) / F.lit(2.0**64) + 0.5
    near = F.lit(False)
    for value, n in rows.groupBy(group).count().collect():
        near |= (F.col(group) == value) & (place < (2 * most + 100) / n)
    order = Window.partitionBy(group).orderBy(F.xxhash64(key), key)
    return rows.where(near).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).drop("_n")
