"""Judge web addresses by a list of blocked and allowed places.

A listed place is a host with a path, such as ``example.org/docs/``. It
covers every address on that host or its subdomains whose path starts with
the listed path, and the longest listed place decides. For each address the
job forms the places that could cover it. A blocked Bloom filter of all
listed places drops nearly all of them, and an exact hash join on the rest
removes the filter's false positives.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.text import ascii_lower

WORDS_PER_BLOCK = 8
BITS_PER_PLACE = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty when it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host = ascii_lower(F.regexp_extract(known, parts, 1))
    return host, F.regexp_extract(known, parts, 2)


def _bits(place_hash: Column) -> list[Column]:
    """One bit for each 32-bit word of a filter block, from separate 5-bit fields of a second hash."""
    second = F.xxhash64(place_hash)
    return [
        F.call_function("shiftleft", F.lit(1), F.shiftrightunsigned(second, 5 * i).bitwiseAND(F.lit(31)).cast("int"))
        for i in range(WORDS_PER_BLOCK)
    ]


def bloom_blocks(places: DataFrame, place_hash: str, blocks: int) -> DataFrame:
    """``(block, w0, w1, ...)``: a Bloom filter in which each place sets one bit in every word of one block."""
    bits = {f"w{i}": bit for i, bit in enumerate(_bits(F.col(place_hash)))}
    return (
        places.select(F.pmod(place_hash, F.lit(blocks)).alias("block"), *[b.alias(w) for w, b in bits.items()])
        .groupBy("block").agg(*[F.bit_or(w).alias(w) for w in bits])
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Each row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. ``rule`` is the longest
    listed place that covers the address, written as host and path, or null.
    ``verdict`` is that place's, else ``otherwise``. Of equally long places
    the one with the longer host decides; of the same place listed twice, the
    last verdict in alphabetical order does. Listed places with a null host,
    path or verdict are ignored. Null addresses and those without ``://`` have an
    empty host and path and get ``otherwise``. Repeated rows are all judged.
    Columns of ``pages`` that are named like a result column are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    listed = (
        rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(
            F.col("host").alias("place_host"), F.col("path").alias("place_path"), "verdict",
            F.regexp_extract("path", "(?s)^.*/", 0).alias("folder"),
        )
    )
    blocks = max(1, ceil(rules.count() * BITS_PER_PLACE / (32 * WORDS_PER_BLOCK)))
    bloom = bloom_blocks(listed.select(F.xxhash64("place_host", "folder").alias("place")), "place", blocks)

    host, path = host_and_path(F.col(url))
    judged = pages.select(
        *[F.col(c).alias(c) for c in pages.columns if c == url or c.lower() not in added],
        host.alias("_host"), path.alias("_path"),
    )
    labels = F.split("_host", r"\.")
    places = (
        judged.select("_host", "_path").distinct()
        .select("*", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("label"))
        .select("_host", "_path", F.array_join(F.slice(labels, F.col("label"), F.size(labels)), ".").alias("place_host"))
        .select("*", F.explode(F.sequence(F.lit(0), F.size(F.split("_path", "/")) - 1)).alias("depth"))
        .withColumn("folder", F.when(F.col("depth") == 0, "").otherwise(
            F.concat(F.call_function("substring_index", F.col("_path"), F.lit("/"), F.col("depth")), F.lit("/"))))
        .withColumn("place", F.xxhash64("place_host", "folder"))
        .withColumn("block", F.pmod("place", F.lit(blocks)))
    )
    all_set = F.lit(True)
    for i, bit in enumerate(_bits(F.col("place"))):
        all_set &= F.col(f"w{i}").bitwiseAND(bit) == bit
    possible = places.join(bloom, "block").where(all_set).select("_host", "_path", "place_host", "folder")
    length = F.struct(F.length("place_host") + F.length("place_path"), F.length("place_host"))
    decisive = (
        possible.join(listed, ["place_host", "folder"]).where(F.startswith("_path", "place_path"))
        .groupBy("_host", "_path")
        .agg(F.max_by(F.struct(F.concat("place_host", "place_path").alias("rule"), "verdict"), length).alias("_best"))
    )
    kept = [F.col(c) for c in judged.columns if c not in ("_host", "_path")]
    return judged.join(decisive, ["_host", "_path"], "left").select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )
