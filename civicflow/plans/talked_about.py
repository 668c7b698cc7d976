"""Contacts that posts mention by name: who is talked about, not only who talks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import WATCHED_PHRASES, mentions_phrase
from civicflow.operators.phrase_search import SPACES, phrase_mentions, plain
from civicflow.plans.posts import author_key, latest_posts
from civicflow.session import run_dir, table


def contact_names(contacts: DataFrame) -> DataFrame:
    """``(contact_id, name)`` of contacts that aren't deleted: first and last name if both are known, else the display name."""
    full = F.coalesce(F.concat("first_name", F.lit(" "), "last_name"), "display_name")
    return contacts.where("is_deleted = 0").select(
        F.col("id").alias("contact_id"), F.trim(F.regexp_replace(full, SPACES, " ")).alias("name")
    ).where("name != ''")


def talked_about(contacts: DataFrame, posts: DataFrame) -> DataFrame:
    """How many posts and authors name each contact, and how many of these posts match a watched phrase.

    Posts are counted for each name before contacts are joined, so a name
    that many contacts share costs no more than one.
    """
    spark = posts.sparkSession
    names = contact_names(contacts).withColumn("phrase", F.lower("name")).distinct()
    path = f"{run_dir(spark, 'contacts-talked-about')}/posts"
    latest_posts(posts, ["text", "user_name", "posted_at"]).select(
        "post_id", plain(F.col("text")).alias("text"), author_key(F.col("user_name")).alias("author"), "posted_at",
        F.coalesce(mentions_phrase("text", WATCHED_PHRASES), F.lit(False)).alias("watched"),
    ).write.parquet(path)
    texts = spark.read.parquet(path)
    counts = phrase_mentions(texts, names, "post_id").join(texts.drop("text"), "post_id").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author").alias("authors"),
        F.count_if("watched").alias("matching"), F.max("posted_at").alias("last_named_at"),
    )
    return names.join(counts, "phrase").select("contact_id", "name", "posts", "authors", "matching", "last_named_at")


def contacts_talked_about(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts named in posts, with the numbers of posts, authors and posts on the watched topic."""
    return talked_about(table(spark, tables, "contacts"), table(spark, tables, "posts"))
