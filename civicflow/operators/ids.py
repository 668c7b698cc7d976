"""Dense surrogate ids without funnelling the table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import shared_dir


def _order_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int | Column = 1,
    id_col: str = "id",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Number rows densely from ``start`` in ``order_by`` order (nulls last).

    With ``partition_by``, numbering restarts at ``start`` in every group, as a
    ``row_number`` window. Without it, numbering is global: the frame is range
    partitioned and sorted once, checkpointed so that its partitions are fixed,
    and each row's id is its partition's offset (from a table with one row per
    partition) plus its position inside the partition. No task ever holds more
    than one range partition.
    """
    order = _order_cols(order_by)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(id_col, F.row_number().over(w) - 1 + _as_col(start))

    spark: SparkSession = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    counts = sorted(
        (r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    numbered = tagged.join(F.broadcast(offset_df), "_pid").withColumn(
        id_col,
        (_as_col(start) + F.col("_offset") + F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)).cast("bigint"),
    )
    return numbered.drop("_pid", "_pos", "_offset")


def _as_col(v: int | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("bigint")
