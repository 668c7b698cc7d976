"""Find documents that contain items of an evaluation benchmark.

A benchmark item is short and a document may be very long, so their Jaccard
similarity says little. What counts is containment: the share of an item's
word shingles that occur in the document. For one MinHash function, the
item's minimum shingle lies in the document with a probability equal to the
containment. The items are therefore partitioned by size, and each partition
gets its own number of MinHash functions and its own number of minima that
a document has to contain. Larger items ask for more, because they meet
common phrases more often. Documents that reach this are candidates, and
each candidate is verified by exact containment.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.llm.text import shingles, words

SIZE_CLASSES = 32


def functions_and_hits(size_class: int, containment: float, miss: float) -> tuple[int, int]:
    """MinHash functions of a size class (items of 2**size_class shingles or more), and minima asked for.

    A document at the containment threshold falls short with a probability of at most ``miss``.
    """
    hits = 1 + max(0, size_class - 3)
    n = hits
    while sum(comb(n, h) * containment**h * (1 - containment) ** (n - h) for h in range(hits)) > miss:
        n += 1
    return n, hits


def benchmark_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", k: int = 5, containment: float = 0.8, miss: float = 1e-6) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that holds at least ``containment`` of an item's shingles.

    Case, punctuation and spacing don't count. Null and empty texts, and
    texts of fewer than ``k`` words, have no shingles and take part in no
    result. Null ids stay null in the result. A repeated document row gives
    repeated results; repeated item rows count once. Other columns are
    ignored.
    """
    classes = [functions_and_hits(c, containment, miss) for c in range(SIZE_CLASSES)]
    sets = stored(
        items.select(F.col(item_id).alias("item"), words(F.col(text)).alias("w")).distinct()
        .select("item", F.array_sort(F.array_distinct(shingles("w", k))).alias("item_set"))
        .where(F.size("item_set") > 0).distinct()
        .withColumn("item_key", F.xxhash64("item", "item_set")),
        "benchmark-sets",
    )
    size_class = F.floor(F.log2(F.size("item_set"))).cast("int")
    minima = stored(
        sets.select(
            "item_key", "item_set",
            F.get(F.array(*[F.lit(n) for n, _ in classes]), size_class).alias("n"),
            F.get(F.array(*[F.lit(h) for _, h in classes]), size_class).alias("hits"),
        )
        .select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("slot"))
        .select("item_key", "hits", F.array_min(F.transform(
            "item_set", lambda s: F.struct(F.xxhash64(s, F.col("slot")).alias("h"), s.alias("shingle")))
        )["shingle"].alias("shingle"))
        .groupBy("item_key", "hits", "shingle").agg(F.count(F.lit(1)).alias("slots")),
        "benchmark-minima",
    )

    texts = docs.select(F.col(doc_id).alias("doc"), words(F.col(text)).alias("w"), F.xxhash64(text).alias("text_key"))
    found = texts.select("text_key", F.explode(F.array_distinct(shingles("w", k))).alias("shingle"))
    candidates = stored(
        found.join(minima, "shingle").groupBy("text_key", "item_key", "hits").agg(F.sum("slots").alias("slots"))
        .where(F.col("slots") >= F.col("hits")).select("text_key", "item_key"),
        "benchmark-candidates",
    )

    suspects = (
        texts.join(candidates.groupBy("text_key").agg(F.collect_set("item_key").alias("item_keys")), "text_key")
        .select("doc", "item_keys", F.array_distinct(shingles("w", k)).alias("doc_set"))
        .select("doc", "doc_set", F.explode("item_keys").alias("item_key"))
    )
    shared = F.size(F.array_intersect("doc_set", "item_set")) / F.size("item_set")
    return (
        suspects.join(sets, "item_key")
        .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), shared.alias("containment"))
        .where(F.col("containment") >= containment)
    )
