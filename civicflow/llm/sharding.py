"""Place rows on storage shards by descending a weighted tree of regions, racks and shards.

At every level each child draws a number from the hash of the row's key and
the child's own name, divided by the child's weight, and the smallest draw
wins. A child is therefore chosen in proportion to its weight. When a weight
changes, rows move only into or out of that child's subtree. A shard that is
added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def layout(shards: int, first_built: int = 40, racks_per_region: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards 0 to ``shards`` - 1.

    The ``first_built`` shards fill racks and regions in turn. Each later one
    is added as ``with_new_shard`` adds it, so growing by a shard takes rows only into it.
    """
    racks = [i // shards_per_rack for i in range(min(shards, first_built))]
    out = [Shard(i, f"region{r // racks_per_region}", f"rack{r}") for i, r in enumerate(racks)]
    while len(out) < shards:
        out = with_new_shard(out)
    return out


def with_new_shard(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The layout with one more shard, which forms a region of its own."""
    number = max((s.number for s in shards), default=-1) + 1
    return [*shards, Shard(number, f"added{number}", f"added{number}", weight)]


def _children(shards: Sequence[Shard]) -> dict[str, dict[str, float]]:
    """For each node of the tree, its children by path and their summed weights."""
    out: dict[str, dict[str, float]] = {}
    for s in shards:
        if s.weight <= 0:
            continue
        path = ["", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"]
        for parent, child in zip(path, path[1:]):
            at = out.setdefault(parent, {})
            at[child] = at.get(child, 0.0) + s.weight
    return out


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """Number of the shard that holds ``key``; null keys all have the same shard."""
    tree = F.create_map(*[
        x for parent, children in _children(shards).items()
        for x in (F.lit(parent), F.array(*[
            F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")) for name, weight in children.items()
        ]))
    ])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(1)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_min(F.transform(F.element_at(tree, node), draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def numbered_within(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 inside each ``group``, without gathering a group.

    Rows are numbered inside the partition they are in. Only the row counts
    of each partition and group are then summed up, to find where each
    partition's numbers start.
    """
    placed = stored(
        rows.sortWithinPartitions(group)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")),
        "numbered-rows",
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return placed.join(starts, [group, "_part"]).withColumn(number, F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def shard_documents(docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard] | None = None,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16 for the row. ``slot`` is the
    row's place in its shard, gapless from 0. ``grown_shard`` is where the row
    lies under the layout ``grown``, which is by default ``shards`` with one more.
    Null texts count as empty. Null ids all go to one shard, and so do
    repeated ids. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id), (F.octet_length(body) + F.lit(16)).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
        shard_of(F.col(doc_id), shards).alias("shard"),
        shard_of(F.col(doc_id), grown or with_new_shard(shards)).alias("grown_shard"),
    )
    return numbered_within(rows, "shard", "slot")
