"""Turn raw documents into training tokens, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps.
Its result is written and read again as the next one's input, so a stage
can be repeated without those before it. The last stage returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import jobs
from civicflow.llm.decontamination import benchmark_leaks
from civicflow.llm.language_id import UNKNOWN, predict_language, train_language_model
from civicflow.llm.near_duplicates import similar_texts
from civicflow.llm.quality import score_quality
from civicflow.llm.storage import stored
from civicflow.operators.membership import likely_among, not_among
from civicflow.session import table


def texts_and_rest(docs: DataFrame) -> DataFrame:
    """``docs`` as ``text`` and ``rest``, which holds all other columns, so that no added column can clash with them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def as_before(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``packed`` with the columns of ``docs``."""
    return packed.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of low quality. The model learns from the labelled documents among ``docs``."""
    model = jobs.quality_model(docs, table(spark, tables, "labels"))
    return as_before(score_quality(texts_and_rest(docs), model).where(F.col("score") >= jobs.QUALITY_LIMIT), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in which no language can be told, such as those without any letter.

    If no document names its language, all that have a letter stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return as_before(predict_language(texts_and_rest(docs), model).where(F.col("lang_pred") != UNKNOWN), docs)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``texts_and_rest`` with ``row``, which only rows of the same id and text share. It sorts by id, rows without one last."""
    no_id, doc_id = F.col("rest.doc_id").isNull().alias("no_id"), F.col("rest.doc_id").alias("doc_id")
    hashes = F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")
    return texts_and_rest(docs).withColumn("row", F.struct(no_id, doc_id, *hashes))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of similar texts: the one with the smallest id.

    Ids may be missing or repeat: rows are told apart by their texts too. What
    happens to a row is decided on keys alone. Texts are joined with the few
    keys that don't simply stay, and only rows that share a key are grouped.
    """
    keyed = with_row_key(docs)
    similar = (F.col("row") != F.col("class_id")).alias("similar")
    decided = similar_texts(keyed, "row").groupBy("row", similar).agg(F.count(F.lit(1)).alias("n"))
    changed = stored(decided.where("similar OR n > 1").select("row", "similar"), "similar-rows")
    kept = not_among(keyed, changed, ["row"])
    repeated = changed.where("NOT similar").select("row")
    if not repeated.isEmpty():
        kept = kept.unionByName(likely_among(keyed, repeated, ["row"]).join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return as_before(kept, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    keyed = with_row_key(docs)
    leaks = stored(benchmark_leaks(keyed, table(spark, tables, "benchmark"), "row").select("row").distinct(), "leaking-rows")
    return as_before(not_among(keyed, leaks, ["row"]), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, as counts and digests, and a digest of the text they decode to."""
    return jobs.token_digests(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``tables``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
