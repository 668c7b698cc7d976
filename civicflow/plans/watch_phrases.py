"""Phrases worth watching: pairs of words that go with the phrases watched so far."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import STOP_WORDS, TOKEN_PATTERN, WATCHED_PHRASES, mentions_phrase, phrases_cut_out, unescape_amp
from civicflow.plans.posts import MONITOR_SINCE, at_utc, posts_by_tracked_authors

BARRIER = "\u0001"


def phrase_candidates(posts: DataFrame, phrases: Sequence[str] = WATCHED_PHRASES, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``(phrase, posts, matching, lift)`` for each two words that follow each other in a post with a watched phrase.

    ``posts`` needs a ``text`` and one row for each post. Stop words and watched
    phrases are in no pair and keep the words around them apart. ``lift`` is
    how much commoner watched phrases are in posts with the pair than in all.
    """
    marked = phrases_cut_out(unescape_amp("text"), phrases, BARRIER)
    words = F.regexp_extract_all(marked, F.lit(f"{TOKEN_PATTERN}|{BARRIER}"), F.lit(0))
    listed = posts.select(mentions_phrase("text", phrases).cast("int").alias("hit"), words.alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b"))
    found = listed.select("hit", F.explode(F.array_distinct(pairs)).alias("pair")).where(
        F.col("pair.b").isNotNull() & ~F.col("pair.a").isin(BARRIER, *stop_words) & ~F.col("pair.b").isin(BARRIER, *stop_words)
    )
    counted = found.groupBy(F.concat_ws(" ", "pair.a", "pair.b").alias("phrase")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("hit").alias("matching")
    )
    share = posts.agg(F.avg(mentions_phrase("text", phrases).cast("int")).alias("share"))
    return counted.where("matching > 0").select(
        "phrase", "posts", "matching", (F.col("matching") / F.col("posts") / share.scalar()).alias("lift")
    )


def watch_phrase_candidates(spark: SparkSession, tables: str, since: datetime = MONITOR_SINCE) -> DataFrame:
    """Two-word phrases that tracked authors use together with the watched phrases."""
    return phrase_candidates(posts_by_tracked_authors(spark, tables).where(F.col("posted_at") >= at_utc(since)))
