"""Drop rows that a join would drop anyway, before they are shuffled.

Where a large table is joined with keys that only few of its rows have, the
shuffle would carry all of it. Here a bitmap of hashed keys goes to every
task. It never drops a row whose key is among the keys, lets few others pass
and has a fixed size, however many keys there are; the join itself follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_CHUNK = 1 << 15  # bits in one bitmap of bitmap_construct_agg


def _bit(on: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(BITS))


def _marked(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """``df`` with ``_likely``, which is true if its columns ``on`` may be among ``keys`` and false if they aren't."""
    maps = keys.select(_bit(on).alias("bit")).groupBy(F.expr(f"bit div {_CHUNK}").alias("_chunk")).agg(
        F.bitmap_construct_agg(F.col("bit") % _CHUNK).alias("_bitmap")
    )
    placed = df.withColumn("_bit", _bit(on)).withColumn("_chunk", F.expr(f"_bit div {_CHUNK}"))
    byte = F.conv(F.hex(F.expr(f"substring(_bitmap, cast(_bit % {_CHUNK} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0
    return placed.join(F.broadcast(maps), "_chunk", "left").select(*df.columns, F.coalesce(is_set, F.lit(False)).alias("_likely"))


def likely_among(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose columns ``on`` are among ``keys``, and a small share of the others.

    The columns must have the same types in both tables, as hashes depend on them.
    """
    return _marked(df, keys, on).where("_likely").drop("_likely")


def not_among(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose columns ``on`` aren't among ``keys``: an anti join that shuffles only rows in doubt."""
    marked = _marked(df, keys, on)
    in_doubt = marked.where("_likely").join(keys.select(*on), list(on), "left_anti")
    return marked.where("NOT _likely").unionByName(in_doubt).drop("_likely")
