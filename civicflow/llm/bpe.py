"""Encode texts with a byte-level BPE vocabulary, and decode them again.

A long text is cut into chunks that overlap, so that many tasks can split it
into pre-tokens at once. A chunk that starts inside a pre-token at first
splits it differently from its left neighbour. Splitting depends only on
what follows, so once both reach the same boundary they agree from there on.
The chunks are stitched at that boundary, and the pieces between the
stitches are encoded. From the first overlap in which two chunks don't
agree, for example inside a very long word, the rest of that text is split
as one.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.batches import ranges, slices
from civicflow.llm.storage import stored
from civicflow.session import limit_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters after a boundary that can still change it: the rest of a contraction, or a lookahead.
LOOKAHEAD = 4


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``: one line for each token, in base 64, and its id."""
    with open(path, "rb") as f:
        return f.read()


def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=by_token, special_tokens={})


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate([*rows, np.empty(0, dtype=np.int32)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _encode_whole(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, SPLIT_PATTERN)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                ids = [np.array(encoding.encode_ordinary(t or ""), dtype=np.int32) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids)], names=["doc", "ids"])

    return encode


def boundaries(text: str, first: int, end: int) -> list[int]:
    """Ends of the pre-tokens of ``text`` from ``first`` to before ``end`` that no further text can change."""
    found = (m.end() for m in regex.finditer(SPLIT_PATTERN, text))
    return [0] * (first == 0) + [p for p in found if first <= p < min(end, len(text) - LOOKAHEAD)]


def _chunks(size: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                starts = range(0, len(text), size)
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[i].as_py()] * len(starts), pa.int64()),
                    pa.array(range(len(starts)), pa.int32()),
                    pa.array([text[s : s + size] for s in starts], pa.string()),
                    pa.array([text[s + size : s + size + overlap] for s in starts], pa.string()),
                ], names=["row", "chunk", "body", "after"])

    return cut


def _boundaries_in_overlaps(size: int, overlap: int) -> Callable[[Column, Column], Column]:
    """Column function: boundaries in a chunk's first characters and in those that follow it."""

    @F.udf("struct<head:array<int>,tail:array<int>>")
    def both(body, after):
        text = body + after
        ends = boundaries(text, 0, len(text))
        return [p for p in ends if p < overlap], [p - size for p in ends if p >= size]

    return both


def encoded_pieces(encode_piece: Callable[[str], list[int]], text: str, first: int, end: float) -> list[int]:
    """Ids of the pre-tokens of ``text`` from the boundary ``first`` up to the boundary ``end``."""
    known: dict[str, list[int]] = {}
    ids: list[int] = []
    for m in regex.finditer(SPLIT_PATTERN, text, pos=first):
        if m.start() >= end:
            break
        piece = m.group()
        if piece not in known:
            known[piece] = encode_piece(piece)
        ids.extend(known[piece])
    return ids


def _encode_parts(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_piece = _encoding(ranks, r"(?s:.+)").encode_ordinary
        for batch in batches:
            for r in batch.to_pylist():
                end = float("inf") if r["end"] is None else r["end"]
                ids = np.array(encoded_pieces(encode_piece, r["text"], r["first"], end), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["row"]], pa.int64()), pa.array([r["part"]], pa.int64()), _lists([ids])],
                    names=["row", "part", "ids"],
                )

    return encode


def encode_texts(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text",
                 chunk: int = 1 << 16, overlap: int = 1 << 11) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: the text's token ids, without special tokens.

    Null and empty texts have no ids. Null ids of documents stay null, and
    repeated rows are all encoded. Other columns are ignored. ``chunk`` and
    ``overlap`` are in characters; texts no longer than a chunk are encoded
    as they are.
    """
    limit_batches(docs.sparkSession)
    given = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = given.schema["doc"].dataType.simpleString()
    short = given.where(F.length("text") <= chunk).mapInArrow(_encode_whole(ranks), f"doc {kind}, ids array<int>")

    long = stored(given.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = stored(
        long.select("row", "text")
        .mapInArrow(_chunks(chunk, overlap), "row bigint, chunk int, body string, after string")
        .repartition("row", "chunk"),
        "text-chunks",
    )
    in_order = Window.partitionBy("row").orderBy("chunk")
    agreed = F.array_min(F.array_intersect(F.lag("ends.tail").over(in_order), "ends.head"))
    stitches = (
        chunks.select("row", "chunk", _boundaries_in_overlaps(chunk, overlap)("body", "after").alias("ends"))
        .select("row", "chunk", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(agreed).alias("first"))
        .withColumn("stitched", F.min(F.col("first").isNotNull()).over(in_order))
        .withColumn("part", F.sum(F.col("stitched").cast("int")).over(in_order))
        .withColumn("next", F.when(F.lead("stitched").over(in_order), F.lead("first").over(in_order)))
    )
    parts = (
        chunks.join(stitches, ["row", "chunk"]).groupBy("row", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("chunk", "body", "after", "next"))).alias("c"),
            F.min_by("first", "chunk").alias("first"),
        )
        .withColumn("last", F.element_at("c", -1))
        .withColumn("text", F.concat(F.array_join("c.body", ""), "last.after"))
        .withColumn("end", F.col("last.next") + F.lit(chunk) * F.size("c"))
    )
    joined = (
        parts.select("row", "part", "text", "first", "end")
        .mapInArrow(_encode_parts(ranks), "row bigint, part bigint, ids array<int>")
        .groupBy("row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("part", "ids")))["ids"]).alias("ids"))
    )
    return short.unionByName(long.select("doc", "row").join(joined, "row").select("doc", "ids")).withColumnRenamed("doc", doc_id)


def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after the other, and where each id's bytes start, with the end of the last."""
    by_id = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([0, *map(len, tokens)])


def joined_bytes(rows: pa.ListArray, data: np.ndarray, starts: np.ndarray, block: int = 1 << 16) -> pa.Array:
    """For each list of token ids, its tokens' bytes; ``block`` ids are looked up at a time. Null lists stay null."""
    ids = rows.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(starts[ids + 1] - starts[ids])))
    out = np.empty(ends[-1], dtype=np.uint8)
    for first in range(0, len(ids), block):
        part, at = ids[first : first + block], ends[first : first + block + 1]
        out[at[0] : at[-1]] = data[np.arange(at[0], at[-1]) + np.repeat(starts[part] - at[:-1], np.diff(at))]
    sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    offsets = ends[np.concatenate(([0], np.cumsum(sizes)))].astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return pc.if_else(rows.is_valid(), found, None)


def decoded(batches: Iterator[pa.ListArray], data: np.ndarray, starts: np.ndarray, most: int = 1 << 17) -> Iterator[pa.Array]:
    """``joined_bytes`` of all lists in order, for about ``most`` ids at a time, as a batch may hold many millions."""
    for rows in batches:
        for start, stop in ranges(pc.list_value_length(rows), most):
            yield joined_bytes(rows.slice(start, stop - start), data, starts)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of token ids stands for: each token's raw bytes, one after the other."""

    @F.arrow_udf("binary")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from decoded(batches, *_token_bytes(ranks))

    return join(ids)
