"""Jobs that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.bpe import decode, encode_texts, read_ranks
from civicflow.llm.collocations import collocations
from civicflow.llm.decontamination import benchmark_leaks
from civicflow.llm.language_id import predict_language, train_language_model
from civicflow.llm.licenses import TEMPLATES, license_notices
from civicflow.llm.near_duplicates import similar_texts
from civicflow.llm.nearest import nearest_neighbours
from civicflow.llm.quality import QualityModel, score_quality, train_quality_model
from civicflow.llm.sampling import bounded_sample
from civicflow.llm.sharding import layout, shard_documents
from civicflow.llm.toxicity import score_toxicity, train_toxicity_model
from civicflow.llm.url_filter import judge_urls
from civicflow.session import table

URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""
SHARDS = 40
QUALITY_LIMIT = 0.3
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def benchmark_leaks_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item's five-word shingles, one row for each such item."""
    return benchmark_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every crawled page's host, path, deciding rule and verdict."""
    pages = table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, decided by its id, and its shard after one more is added."""
    return shard_documents(table(spark, tables, "documents"), layout(SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    return token_digests(table(spark, tables, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text of ``docs`` with the vocabulary in the folder ``TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encode_texts(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def fold(folds: int) -> Column:
    """Part of the documents that a row belongs to, from 0, for keeping some aside from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    predicted = predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = 3000) -> DataFrame:
    """Texts of ``docs`` with ``label``: at most ``most`` of each value, outside of the fold that is kept aside."""
    rows = labels.select("doc_id", label).dropna().where(fold(5) != 0)
    return docs.select("doc_id", "text").join(F.broadcast(bounded_sample(rows, label, "doc_id", most)), "doc_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return train_quality_model(labelled_sample(docs, labels, "quality"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, learned from the labels of four fifths of them."""
    docs = table(spark, tables, "documents")
    scored = score_quality(docs.select("doc_id", "text"), quality_model(docs, table(spark, tables, "labels")))
    return scored.select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from confirmed toxic ones and from unlabelled text."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    toxic = labelled_sample(docs, labels.where(F.col("toxic") == 1), "toxic")
    others = bounded_sample(docs.select("doc_id", F.lit(0).alias("group")).where(fold(5) != 0), "group", "doc_id", 6000)
    prior = labels.where(fold(5) != 0).agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity_model(toxic, docs.select("doc_id", "text").join(F.broadcast(others), "doc_id"), prior)
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document, with where the phrases stand."""
    found = license_notices(spark, table(spark, tables, "documents"), TEMPLATES)
    phrases = F.filter("notices", lambda n: n["exact"])
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").cast("bigint").alias("first_word"),
        F.array_max("phrases.start").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    return nearest_neighbours(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of texts that it is similar to, and its number of similar documents."""
    return similar_texts(table(spark, tables, "documents"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together, over all documents."""
    return collocations(table(spark, tables, "documents"))
