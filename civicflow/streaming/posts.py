"""Post monitoring and keyword counts over posts read as a stream.

Posts arrive late and repeated. Both jobs keep, per post, its latest landing
seen so far in an append-only history written one folder per batch; a batch
looks up only the posts (or authors) it touches, so the history is scanned
but never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import WATCHED_PHRASES, matched_phrases
from civicflow.operators.relational import latest_by
from civicflow.operators.series import utc_day
from civicflow.plans.posts import MONITOR_COLUMNS, author_key, monitor_posts_of, posts_by_handles, tracked_authors
from civicflow.session import run_dir, table
from civicflow.sources.buckets import BucketedTable
from civicflow.sources.snapshots import SnapshotTable
from civicflow.streaming import BatchIncrements, run_until_caught_up, table_stream

POST_COLUMNS = ["post_id", "posted_at", "user_name", "text", "lang", "fetched_at"]


def keyword_counts_stream(spark: SparkSession, posts: DataFrame, root: str,
                          phrases: Sequence[str] = WATCHED_PHRASES) -> SnapshotTable:
    """Maintain daily counts of posts per watched phrase, each post counted from its latest landing.

    For every post the batch touches, its previous contribution (from the
    history) is withdrawn and its new one added, so the counts table is
    updated by a small delta instead of being recounted.
    """
    history = BatchIncrements(spark, f"{root}/history")
    counts = SnapshotTable(spark, f"{root}/counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts.has_tag(str(batch_id)):
            return
        rows = batch.select(
            "post_id", "fetched_at", utc_day(F.col("posted_at")).alias("day"),
            matched_phrases(F.col("text"), phrases).alias("phrases"),
        )
        latest_in_batch = latest_by(rows, ["post_id"], ["fetched_at"])
        past = history.read(before=batch_id)
        if past is None:
            before = None
            merged = latest_in_batch
        else:
            before = latest_by(
                past.drop("batch_id").join(latest_in_batch.select("post_id"), "post_id", "left_semi"),
                ["post_id"], ["fetched_at"],
            )
            merged = latest_by(before.unionByName(latest_in_batch), ["post_id"], ["fetched_at"])
        changed = merged.join(latest_in_batch.select("post_id", F.col("fetched_at").alias("_f")), "post_id").where(
            F.col("fetched_at") == F.col("_f")
        ).drop("_f")
        changed = history.write(changed, batch_id)

        def contribution(df: DataFrame, sign: int) -> DataFrame:
            return df.select(F.explode("phrases").alias("phrase"), "day", F.lit(sign).alias("delta"))

        delta = contribution(changed, 1)
        if before is not None:
            replaced = before.join(changed.select("post_id"), "post_id", "left_semi")
            delta = delta.unionByName(contribution(replaced, -1))
        old = counts.read()
        if old is not None:
            delta = delta.unionByName(old.select("phrase", "day", F.col("posts").alias("delta")))
        new_counts = delta.groupBy("phrase", "day").agg(F.sum("delta").cast("bigint").alias("posts")).where(
            F.col("posts") > 0
        )
        counts.write(new_counts, tag=str(batch_id))

    run_until_caught_up(posts, f"{root}/_checkpoint", handle)
    return counts


def streaming_keyword_counts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Daily posts per watched phrase over the posts consumed as a stream."""
    root = root or run_dir(spark, "streaming_keyword_counts")
    counts = keyword_counts_stream(spark, table_stream(spark, tables, "posts"), root)
    current = counts.read()
    if current is None:
        return spark.createDataFrame([], "phrase string, day date, posts bigint")
    return current.select("phrase", "day", "posts")


def post_monitor_stream(spark: SparkSession, posts: DataFrame, handles: DataFrame, root: str) -> BucketedTable:
    """Keep the monitored-post table current while posts stream in.

    Only posts of tracked authors are kept in the history. After each batch
    the newest-301 selection is recomputed for the authors the batch touched
    and takes the place of their rows in the output table.
    """
    history = BatchIncrements(spark, f"{root}/history")
    output = BucketedTable(spark, f"{root}/monitored", "userName")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if output.has_tag(str(batch_id)):
            return
        tracked = posts_by_handles(batch.select(*POST_COLUMNS), handles)
        tracked = history.write(tracked, batch_id)
        touched = tracked.select(author_key(F.col("user_name")).alias("_author")).distinct()
        rows = history.read().drop("batch_id")
        rows = rows.join(touched, author_key(F.col("user_name")) == F.col("_author"), "left_semi")
        # An author's name may be spelled in upper and lower case, and the history has every spelling.
        names = rows.select(F.col("user_name").alias("userName"))
        output.replace(monitor_posts_of(rows, handles).select(*MONITOR_COLUMNS), names, tag=str(batch_id))

    run_until_caught_up(posts, f"{root}/_checkpoint", handle)
    return output


def streaming_post_monitor(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The monitored-post table after consuming all posts as a stream."""
    root = root or run_dir(spark, "streaming_post_monitor")
    handles = table(spark, tables, "social_media")
    output = post_monitor_stream(spark, table_stream(spark, tables, "posts"), handles, root)
    current = output.read()
    if current is None:
        return spark.createDataFrame([], "datetime timestamp, tweetID bigint, text string, userName string")
    return current
