"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side become null."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One row per ``keys``: the row that is largest by ``order``.

    Runs as an aggregation (``max_by``) rather than a window, so each task
    combines its rows per key before the shuffle and a hot key costs one
    partial row per task, not one task holding the whole group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_key).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def unseen_rows(df: DataFrame, seen: DataFrame | None, key: Sequence[str] | str) -> DataFrame:
    """Rows whose key is not in ``seen``; with no state yet every row is kept."""
    if seen is None:
        return df
    key = [key] if isinstance(key, str) else list(key)
    return df.join(seen.select(*key), key, "left_anti")


def replace_where(
    target: DataFrame, scope: DataFrame, rows: DataFrame, key: Sequence[str] | str
) -> DataFrame:
    """``target`` without the rows whose key is in ``scope``, plus ``rows``.

    The delete-and-insert of an operational table, written as a new complete
    table rather than as two transactions.
    """
    key = [key] if isinstance(key, str) else list(key)
    kept = target.join(scope.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def row_audit(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Rows and distinct rows, overall or per ``by`` group."""
    by = list(by or [])
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
