"""Conversations between tracked authors, rebuilt from replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import WATCHED_PHRASES, mentions_phrase
from civicflow.operators.components import connected_components
from civicflow.plans.posts import author_key, latest_posts, tracked_authors
from civicflow.session import table


def conversations_of(posts: DataFrame, links: DataFrame, handles: DataFrame,
                     phrases: Sequence[str] = WATCHED_PHRASES) -> DataFrame:
    """One row per conversation in which at least two tracked authors take part.

    Posts joined by any chain of replies are one conversation, named by its
    smallest post id. Posts that never landed still join others, but are not
    counted.
    """
    replies = links.where((F.col("kind") == "reply") & F.col("target_id").isNotNull())
    threads = connected_components(replies, "post_id", "target_id").select(
        F.col("node").alias("post_id"), F.col("component").alias("conversation_id")
    )
    linked = latest_posts(posts.join(threads, "post_id", "left_semi"), ["posted_at", "user_name", "text"])
    per_author = linked.join(threads, "post_id").groupBy("conversation_id", author_key(F.col("user_name")).alias("author")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(mentions_phrase("text", phrases)).alias("matching"),
        F.min("posted_at").alias("started_at"), F.max("posted_at").alias("last_at"),
    )
    tracked = tracked_authors(handles).withColumn("_tracked", F.lit(True))
    return per_author.join(tracked, "author", "left").groupBy("conversation_id").agg(
        F.sum("posts").alias("posts"), F.count("author").alias("authors"), F.count("_tracked").alias("tracked_authors"),
        F.sum("matching").alias("matching"), F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
    ).where("tracked_authors >= 2")


def tracked_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Size, time span and watched phrases of every conversation between tracked authors."""
    return conversations_of(*(table(spark, tables, n) for n in ("posts", "post_links", "social_media")))
