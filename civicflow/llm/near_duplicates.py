"""Join texts whose word shingles have a high Jaccard similarity, along chosen paths.

Texts with the same set of shingles are one record. In every run, records
are split again and again by a token that they share, namely by the smallest
value of one of many hash functions over their shingles. Which function
splits a bucket follows from the path that led to it, so equal records take
equal paths, and a similar pair stays together with a known probability.
Small buckets are compared by brute force, on the records' signatures.
Runs repeat until a pair at the threshold is missed only with a set
probability.

Records linked in any run form groups. Inside each group all pairs are then
compared on their whole sets of shingles, block by block, so the links are
exact and no pair is ever written out. A group of many blocks has to copy its
sets for each of them, so these are sent as differences from the set of one
record of the group, which are small where texts are similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.batches import mix, shingle_hashes, slices, word_hashes
from civicflow.llm.storage import stored
from civicflow.operators.components import connected_components
from civicflow.operators.membership import likely_among
from civicflow.session import limit_batches

HASHES = 64
FIRST_SPLITS = 2
MOST_SPLITS = 12
BUCKET = 2048
BLOCK = 512


def sets_of_shingles(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text. A text of fewer than ``k`` words is one shingle; one without words has none."""
    shingles, at = shingle_hashes(texts, k)
    words, word_at = word_hashes(texts)
    out = []
    for i in range(len(texts)):
        own = words[word_at[i] : word_at[i + 1]]
        if 0 < len(own) < k:
            whole = np.uint64(len(own))
            for w in own:
                whole = mix(np.array([whole]) ^ w)[0]
            out.append(np.array([whole]))
        else:
            out.append(np.unique(shingles[at[i] : at[i + 1]]))
    return out


def signatures_of(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set of shingles, the smallest value of each hash function."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    odd = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat((flat * a) >> np.uint64(32), starts) for a in odd], axis=1).astype(np.uint32)


def next_node(nodes: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Where each record goes from its node: the node itself chooses the hash function that splits it."""
    mixed = mix(nodes)
    chosen = signatures[np.arange(len(nodes)), (mixed % np.uint64(HASHES)).astype(int)]
    return mix(mixed ^ (chosen.astype(np.uint64) + np.uint64(1)))


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    at = np.arange(len(linked), dtype=np.int32)
    while True:
        smallest = np.where(linked, at, np.int32(len(at))).min(axis=1, initial=len(at))
        moved = np.minimum(at, smallest)
        moved = moved[moved]
        if (moved == at).all():
            return at
        at = moved


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold the rows of one ``key``, from batches that are sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            part = batch.slice(start, stop - start)
            if rest and part.num_rows and rest[-1][key][0] != part[key][0]:
                yield pa.Table.from_batches(rest)
                rest = []
            if part.num_rows:
                rest.append(part)
    if rest:
        yield pa.Table.from_batches(rest)


def _records(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                sets = sets_of_shingles(part["text"], k)
                rows = np.array([i for i, x in enumerate(sets) if len(x)], dtype=int)
                records, signatures = np.full(part.num_rows, None), np.full(part.num_rows, None)
                if len(rows):
                    kept = [sets[i] for i in rows]
                    # The sum of a set's mixed shingles names the set.
                    sums = np.add.reduceat(mix(np.concatenate(kept) + np.uint64(1)), np.cumsum([0, *map(len, kept[:-1])]))
                    records[rows] = mix(sums).view(np.int64)
                    signatures[rows] = [x.tobytes() for x in signatures_of(kept)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["text_key"], pa.array(records, pa.int64()), pa.array(signatures, pa.binary())],
                    names=["doc", "text_key", "record", "signature"],
                )

    return run


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, HASHES)


def _first_nodes(runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = _signatures(batch["signature"])
            for r in range(runs):
                nodes = mix(np.full(len(signatures), r + 1, dtype=np.uint64))
                for _ in range(FIRST_SPLITS):
                    nodes = next_node(nodes, signatures)
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch["record"]], names=["node", "record"])

    return run


def _deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = next_node(batch["node"].to_numpy().view(np.uint64), _signatures(batch["signature"]))
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch["record"]], names=["node", "record"])


def _compare_bucket(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links from each record of a bucket to the first one of its component, by the share of equal signature values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in whole_groups(batches, "node"):
            signatures, records = _signatures(bucket["signature"]), bucket["record"].to_numpy()
            equal = np.zeros((len(records), len(records)), dtype=np.uint8)
            for h in range(HASHES):
                equal += signatures[:, h, None] == signatures[None, :, h]
            first = records[local_components(equal >= least * HASHES)]
            linked = first != records
            yield pa.RecordBatch.from_arrays([pa.array(records[linked]), pa.array(first[linked])], names=["src", "dst"])

    return run


def shared_counts(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """For each pair of sets from ``a`` and ``b``, how many elements they share."""
    owners_a, owners_b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b))
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(flat_a, flat_b)
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, len(common), width):
        columns = common[start : start + width]
        parts = []
        for flat, owners, n in ((flat_a, owners_a, len(a)), (flat_b, owners_b, len(b))):
            at = np.minimum(np.searchsorted(columns, flat), len(columns) - 1)
            here = columns[at] == flat
            m = np.zeros((n, len(columns)), dtype=np.float32)
            m[owners[here], at[here]] = 1
            parts.append(m)
        out += parts[0] @ parts[1].T
    return out


def _verify(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links between two blocks of a group: their number for each record, and one record it is connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in whole_groups(batches, "pair"):
            records, copies = pair["record"].to_numpy(), pair["copies"].to_numpy()
            differences = [x.values.to_numpy() for x in pair["differences"]]
            left, right = (np.flatnonzero(pair["side"].to_numpy() == s) for s in (0, 1))
            if pair["within"][0].as_py():
                right = left
            sizes = pair["size"].to_numpy().astype(np.float32)
            from_centre = np.array([len(x) for x in differences], dtype=np.float32)
            linked = np.zeros((len(records), len(records)), dtype=bool)
            if len(left) and len(right):
                # Two sets differ where exactly one of them differs from the centre.
                in_both = shared_counts([differences[i] for i in left], [differences[i] for i in right])
                apart = from_centre[left][:, None] + from_centre[right] - 2 * in_both
                total = sizes[left][:, None] + sizes[right]
                linked[np.ix_(left, right)] = total - apart >= threshold * (total + apart) - 2e-3
            linked |= linked.T
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([
                pa.array(records), pa.array(linked @ copies), pa.array(records[local_components(linked)]),
            ], names=["record", "links", "first"])

    return run


def _shingles(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                sets = [s.view(np.int64) for s in sets_of_shingles(part["text"], k)]
                yield pa.RecordBatch.from_arrays(
                    [part["record"], part["component"], pa.array(sets, pa.list_(pa.int64()))], names=["record", "component", "shingles"]
                )

    return run


def _candidate_links(records: DataFrame, runs: int, least: float) -> DataFrame:
    """Links that connect all records which met in a bucket and have at least ``least`` of their signatures in common.

    Records of a bucket that is still large after many splits agree in so
    much that all of them are linked; the exact comparison follows anyway.
    """
    signed = records.select("record", "signature")
    nodes = signed.mapInArrow(_first_nodes(runs), "node bigint, record bigint")
    found = []
    for split in range(FIRST_SPLITS, MOST_SPLITS + 1):
        nodes = stored(nodes, "text-nodes")
        sized = nodes.join(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("record").alias("first")).where("n > 1"), "node")
        small, large = sized.where(F.col("n") <= BUCKET), sized.where(F.col("n") > BUCKET)
        found.append(
            small.select("node", "record").join(signed, "record").repartition("node").sortWithinPartitions("node", "record")
            .mapInArrow(_compare_bucket(least), "src bigint, dst bigint")
        )
        if large.isEmpty():
            break
        if split == MOST_SPLITS:
            found.append(large.select(F.col("record").alias("src"), F.col("first").alias("dst")))
        nodes = large.select("node", "record").join(signed, "record").mapInArrow(_deeper, "node bigint, record bigint")
    return reduce(DataFrame.unionByName, found)


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 5, threshold: float = 0.8,
                  miss: float = 1e-4) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row of ``docs``.

    ``n_links`` counts the other rows whose text is similar. ``class_id`` is
    the smallest id among the texts that such links connect, directly or
    through others. Equal texts are similar. A text of fewer than ``k`` words is compared as a
    whole; null texts and those without any word are similar to nothing. Null
    ids are counted as links but don't name a class unless it has no other
    id. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    named = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_key"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = named.schema["doc"].dataType.simpleString()
    members = stored(
        named.mapInArrow(_records(k), f"doc {id_type}, text_key bigint, record bigint, signature binary"), "text-signatures"
    )
    records = stored(
        members.where("record IS NOT NULL").groupBy("record").agg(
            F.first("signature").alias("signature"), F.count(F.lit(1)).alias("copies"),
            F.min("doc").alias("smallest"), F.min(F.struct("doc", "text_key")).alias("example"),
        ),
        "text-records",
    )
    links = _candidate_links(records, ceil(log(miss) / log(1 - threshold**FIRST_SPLITS)), threshold - 0.2)
    groups = stored(connected_components(links).select(F.col("node").alias("record"), "component"), "text-groups")

    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    compared = records.join(groups, "record").join(blocks, "component").select(
        "record", "component", "blocks", "copies", F.col("example.doc").alias("doc"), F.col("example.text_key").alias("text_key")
    )
    # Stored, so that Spark sees how few keys there are when it joins them with the texts.
    examples = stored(compared.select("record", "component", "blocks", "text_key", F.col("doc").alias("example")), "text-examples")

    def sets_of(some: DataFrame) -> DataFrame:
        return (
            likely_among(named, some, ["text_key"]).join(some, "text_key").where(F.col("doc").eqNullSafe(F.col("example"))).select("record", "component", "text")
            .mapInArrow(_shingles(k), "record bigint, component bigint, shingles array<bigint>")
        )

    # A component is named by one of its records, which is the centre of a group of several blocks.
    of_centres = sets_of(examples.where("blocks > 1 AND record = component")).dropDuplicates(["component"])
    centres = stored(of_centres.select("component", F.col("shingles").alias("centre")), "text-centres")
    sets = sets_of(examples).join(centres, "component", "left").select(
        "record", F.size("shingles").alias("size"),
        F.when(F.col("centre").isNull(), F.col("shingles"))
        .otherwise(F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))).alias("differences"),
    ).dropDuplicates(["record"])
    own, other = F.pmod(F.xxhash64("record"), F.col("blocks")).cast("int"), F.col("other")
    exact = stored(
        compared.withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "record", "copies", (F.col("own") > other).cast("int").alias("side"), (F.col("own") == other).alias("within"),
            F.xxhash64("component", F.least("own", other), F.greatest("own", other)).alias("pair"),
        )
        .join(sets, "record").repartition("pair").sortWithinPartitions("pair", "record")
        .mapInArrow(_verify(threshold), "record bigint, links bigint, first bigint"),
        "text-links",
    )
    classes = connected_components(exact.where("record != first"), "record", "first").withColumnRenamed("node", "record")
    found = (
        records.select("record", "smallest", "copies")
        .join(exact.groupBy("record").agg(F.sum("links").alias("links")), "record", "left")
        .join(classes, "record", "left").withColumn("component", F.coalesce("component", "record"))
    )
    named_classes = found.groupBy("component").agg(F.min("smallest").alias("class_id"))
    found = found.join(named_classes, "component").select(
        "record", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return members.select("doc", "record").join(found, "record", "left").select(
        F.col("doc").alias(doc_id), F.when(F.col("record").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
