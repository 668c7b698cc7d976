"""Fingerprints of documents from which changed paragraphs can be read back.

A fingerprint is an invertible Bloom lookup sketch (Eppstein et al., "What's
the Difference?", SIGCOMM 2011). Every distinct paragraph is hashed, and its
hash is added to one cell in each of three rows of cells. Subtracting the
sketches of two versions cancels what they share. A cell that then holds a
single hash gives it away, and taking it out of its other cells frees more.

A sketch has a fixed size, so this fails if too much has changed. Then the
versions are compared again on larger sketches: the range of hashes is cut
into eight parts with a sketch each, and parts that fail are cut again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

ROWS = 3
ROW_BITS = 3
PART_BITS = 3
PEELINGS = 10


def paragraph_hashes(text: Column) -> Column:
    """Distinct hashes of the paragraphs of ``text``: its lines without outer blanks. Null and blank texts have none."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\n\r]+"), lambda line: F.trim(line))
    return F.array_distinct(F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line)))


def _in_cell(key: Column, cell: Column) -> Column:
    return key.bitwiseAND(cell["mask"]) == cell["bits"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _check(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(0xFFFFFFFF)


def _cell(place: Column, n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(place["mask"].alias("mask"), place["bits"].alias("bits"), n.alias("n"), keys.alias("keys"), checks.alias("checks"))


def _minus(a: Column, b: Column) -> Column:
    return _cell(a, a["n"] - b["n"], a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"]))


def _places(first: int, n: int) -> Column:
    """The values of the ``n`` bits of a hash from bit ``first``, each with the mask that selects these bits."""
    unit = F.lit(1 << first).cast("bigint")
    values = F.sequence(F.lit(0), F.lit((1 << n) - 1))
    return F.transform(values, lambda v: F.struct((unit * ((1 << n) - 1)).alias("mask"), (unit * v).alias("bits")))


def sketch(hashes: Column) -> Column:
    """Cells of the distinct ``hashes``: how many each holds, and the exclusive-or of the hashes and of their checks.

    Each row of cells goes by other bits of the hashes.
    """
    zero = F.lit(0).cast("bigint")

    def add(cell: Column, key: Column) -> Column:
        return _cell(cell, cell["n"] + 1, cell["keys"].bitwiseXOR(key), cell["checks"].bitwiseXOR(_check(key)))

    places = F.concat(*[_places(row * ROW_BITS, ROW_BITS) for row in range(ROWS)])
    return _let(hashes, lambda keys: F.transform(places, lambda place: F.aggregate(
        F.filter(keys, lambda key: _in_cell(key, place)), _cell(place, F.lit(0), zero, zero), add
    )))


def fingerprint(hashes: Column) -> Column:
    """The sketch of ``hashes`` as a string of fixed layout: one item for each cell."""
    return F.array_join(
        F.transform(sketch(hashes), lambda c: F.when(c["n"] == 0, "").otherwise(
            F.concat_ws(":", c["n"].cast("string"), F.hex(c["keys"]), F.hex(c["checks"]))
        )), ",",
    )


def peel(difference: Column) -> Column:
    """Hashes read back from the difference of two sketches: ``removed`` and ``added``, and whether these are ``all``."""
    none = F.array().cast("array<bigint>")
    start = F.struct(difference.alias("cells"), none.alias("removed"), none.alias("added"))

    def once(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["keys"])))
        single = F.array_distinct(F.transform(pure, lambda c: F.struct(*[c[f].alias(f) for f in ("n", "keys", "checks")])))
        return _let(single, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda c: F.aggregate(
                F.filter(found, lambda s: _in_cell(s["keys"], c)), c, _minus
            )).alias("cells"),
            F.concat(state["removed"], F.filter(found, lambda s: s["n"] == 1)["keys"]).alias("removed"),
            F.concat(state["added"], F.filter(found, lambda s: s["n"] == -1)["keys"]).alias("added"),
        )))

    def finish(state: Column) -> Column:
        left = F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["keys"] != 0) | (c["checks"] != 0))
        return F.struct((~left).alias("all"), state["removed"].alias("removed"), state["added"].alias("added"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), start, once, finish)


def changed_paragraphs(versions: DataFrame, key: str, before: str = "before", after: str = "after") -> DataFrame:
    """``(key, removed, added)``: hashes of the paragraphs that differ between two versions.

    ``versions`` has one row for each ``key``, with the ``paragraph_hashes`` of
    both versions. Rows that share a key, null included, count as one pair
    with the changes of all. Other columns are ignored.
    """
    rows = versions.select(F.col(key).alias("of"), F.col(before).alias("a"), F.col(after).alias("b"))
    found, depth = [], 0
    while True:
        tried = stored(
            rows.withColumn("found", peel(F.zip_with(sketch(F.col("a")), sketch(F.col("b")), _minus))).select(
                "of", *[F.when(~F.col("found.all"), F.col(c)).alias(c) for c in ("a", "b")],
                *[F.when(F.col("found.all"), F.col(f"found.{c}")).alias(c) for c in ("removed", "added")],
            ), "changed-paragraphs",
        )
        found.append(tried.where("removed IS NOT NULL").select("of", "removed", "added"))
        failed = tried.where("removed IS NULL")
        if failed.isEmpty():
            break
        parts = failed.withColumn("part", F.explode(_places(ROWS * ROW_BITS + depth * PART_BITS, PART_BITS)))
        rows = parts.select("of", *[F.filter(c, lambda key: _in_cell(key, F.col("part"))).alias(c) for c in ("a", "b")])
        depth += 1
    whole = reduce(DataFrame.unionByName, found).groupBy("of").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("removed", "added")]
    )
    return whole.withColumnRenamed("of", key)


def likeness(before: Column, after: Column, changes: Column) -> Column:
    """Share of the paragraphs of two versions that both have, from 0 to 1, given the number of ``changes``.

    Two versions without any paragraph are alike.
    """
    total = F.size(before) + F.size(after)
    return F.when(total == 0, 1.0).otherwise((total - changes) / total)
