"""Phrases whose words stand together more often than their parts suggest.

Texts are cut by prefix-free parsing (Boucher et al., "Prefix-free parsing for
building big BWTs", 2019): wherever a window of three words hashes to a
trigger, one chunk ends and the next begins. Both hold the window. Repeated
passages so give the same chunks wherever they stand, and only distinct
chunks are searched for phrases, each weighted by how often it occurs. A
phrase that starts in an overlap is counted in the later chunk only.

Words and phrases of two words are counted first. A longer phrase can only be
frequent if every two words in it are, so the rest is left out early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.batches import bytes_and_offsets, mix, slices
from civicflow.llm.storage import stored
from civicflow.operators.ids import assign_ids

LONGEST = 4
OVERLAP = LONGEST - 1
WORDS_A_CHUNK = 32
MOST_PAIRS = 1 << 25

_BREAK = ord("\n")
# A-Z in lower case, a tab as a blank, and every character that ends a piece as a line break.
_PLAIN = bytes(_BREAK if chr(b) in ".,;:!?\n\v\f\r" else ord(chr(b).lower()) if b < 128 and b != 9 else 32 if b == 9 else b for b in range(256))


class Words:
    """Words of several texts in one buffer: where each starts and ends, and the number of its text and of its piece."""

    def __init__(self, texts: pa.Array):
        data, offsets = bytes_and_offsets(texts)
        self.data = np.frombuffer(data.tobytes().translate(_PLAIN), dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = (self.data != 32) & (self.data != _BREAK)
        first = np.zeros(len(data) + 1, dtype=bool)
        first[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        breaks = np.concatenate(([0], np.cumsum(self.data == _BREAK)))
        self.piece = breaks[self.starts] + self.text

    def strings(self) -> pa.Array:
        lengths = self.ends - self.starts
        inside = np.repeat(self.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return _strings(self.data[inside], np.concatenate(([0], np.cumsum(lengths))))


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def _triggers(words: Words) -> np.ndarray:
    """Words at which a chunk begins: the first of each text, and those whose window of words hashes to a trigger.

    The hash is a sum over the window's bytes, so blanks between words don't matter.
    """
    n = len(words.starts)
    first = np.ones(n, dtype=bool)
    first[1:] = words.text[1:] != words.text[:-1]
    values = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
    values[[32, _BREAK]] = 0
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(values[words.data], out=sums[1:])
    last = np.arange(n - OVERLAP + 1) + OVERLAP - 1
    window = mix(sums[words.ends[last]] - sums[words.starts[: len(last)]])
    whole = words.text[last] == words.text[: len(last)]
    first[: len(last)] |= whole & (window % np.uint64(WORDS_A_CHUNK) == 0)
    return np.flatnonzero(first)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each text, with the number of words that count as starts of phrases in them."""
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            words = Words(part["text"])
            if not len(words.starts):
                continue
            at = _triggers(words)
            after = np.append(at[1:], len(words.starts))
            own = after - at
            more = np.append(words.text[at[1:]] == words.text[at[:-1]], False)
            last = np.where(more, np.minimum(after + OVERLAP, len(words.starts)) - 1, after - 1)
            begin, end = words.starts[at], words.ends[last]
            lengths = end - begin
            inside = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            chunks = _strings(words.data[inside], np.concatenate(([0], np.cumsum(lengths))))
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(words.text[at])), chunks, pa.array(own)], names=["lang", "chunk", "own"]
            )


def _hashes(phrases: pa.Array) -> np.ndarray:
    """A hash of each string, from its bytes and their places."""
    data, offsets = bytes_and_offsets(phrases)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix((place << np.uint64(8)) + data), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def _phrase_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch["phrase"]).view(np.int64))], names=["hash"])


def _phrases(sizes: range, pairs: Callable[[], np.ndarray | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of ``sizes`` words that start in the chunks' own words, with their weights.

    ``pairs`` gives the sorted hashes of the two-word phrases that longer ones may hold, or None for all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = pairs()
        for batch in batches:
            for start, stop in slices(batch["chunk"], max_rows=1 << 20):
                part = batch.slice(start, stop - start)
                words = Words(part["chunk"])
                strings, n = words.strings(), len(words.starts)
                firsts = np.searchsorted(words.text, np.arange(part.num_rows))
                counts = np.arange(n) - firsts[words.text] < part["own"].to_numpy()[words.text]
                good = np.ones(max(n - 1, 0), dtype=bool)
                if allowed is not None and n > 1:
                    hashes = _hashes(pc.binary_join_element_wise(strings[:-1], strings[1:], " "))
                    near = np.minimum(np.searchsorted(allowed, hashes), max(len(allowed) - 1, 0))
                    good = allowed[near] == hashes if len(allowed) else ~good
                tables = []
                for size in sizes:
                    kept = counts[: max(n - size + 1, 0)] & (words.piece[size - 1 :] == words.piece[: max(n - size + 1, 0)])
                    for i in range(size - 1):
                        kept = kept & good[i : i + len(kept)]
                    at = np.flatnonzero(kept)
                    phrase = pc.binary_join_element_wise(*[strings.take(pa.array(at + i)) for i in range(size)], " ")
                    owner = pa.array(words.text[at])
                    tables.append(pa.table({"lang": part["lang"].take(owner), "phrase": phrase, "n": part["n"].take(owner)}))
                summed = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
                summed = summed.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
                yield from summed.cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])).to_batches()

    return run


def _counted(chunks: DataFrame, sizes: range, least: int, pairs: Callable[[], np.ndarray | None]) -> DataFrame:
    found = chunks.select("lang", "chunk", "own", "n").mapInArrow(_phrases(sizes, pairs), "lang string, phrase string, n bigint")
    return stored(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")


def _span(start: int | Column, n: int | Column) -> Column:
    return F.array_join(F.slice("words", start, n), " ")


def _inner(k: int) -> Column:
    """Every ``k`` consecutive words of longer phrases."""
    starts = F.sequence(F.lit(1), F.size("words") - k + 1)
    return F.when(F.size("words") > k, F.transform(starts, lambda i: _span(i, F.lit(k)))).otherwise(F.array().cast("array<string>"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000,
                 covered: int = 80, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of two to four words in each language.

    Only A-Z are lower-cased. Punctuation and line breaks part phrases, blanks
    and tabs part words. ``a`` counts the phrase, at least ``least`` times.
    It is cut in two where ``score``, two million times ``a`` over the sum of
    its parts' counts ``l`` and ``r``, is lowest. ``n`` counts all words of the
    language. A phrase is left out if a longer one around it is at least
    ``covered`` percent as frequent.

    Null texts count as empty and a null language as ``und``. Repeated rows
    count each time. Other columns are ignored.

    Frequent pairs of words go to every task as 8-byte hashes. If there are
    more than ``most_pairs``, they don't, and longer phrases are all counted;
    the result is the same.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chunks = stored(
        rows.mapInArrow(_chunks, "lang string, chunk string, own bigint")
        .groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("n")), "text-chunks",
    )
    short = _counted(chunks, range(1, 3), least, lambda: None)
    pairs = short.where(F.instr("phrase", " ") > 0).select("phrase")
    sent = None
    if pairs.count() <= most_pairs:
        hashes = pairs.mapInArrow(_phrase_hashes, "hash bigint").toArrow()["hash"].to_numpy().view(np.uint64)
        sent = docs.sparkSession.sparkContext.broadcast(np.sort(hashes))
    longer = _counted(chunks, range(3, LONGEST + 1), least, lambda: sent.value if sent else None)
    counts = short.unionByName(longer)
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    size = F.size("words")
    inner = F.concat(*[_inner(k) for k in range(2, LONGEST)])
    around = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered)
    )
    parts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _span(1, F.col("k")).alias("left"), _span(F.col("k") + 1, size).alias("right")
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = assign_ids(scored, ["lang", F.desc("score"), F.desc("a"), "phrase"], id_col="place")
    ranked = stored(ranked, "ranked-phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    first = ranked.groupBy("lang").agg(F.min("place").alias("first")).join(totals, "lang")
    return ranked.join(F.broadcast(first), "lang").withColumn("rank", F.col("place") - F.col("first") + 1).where(
        F.col("rank") <= most
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
