"""Who talks about the watched topic: stored monitored posts beside the contacts who wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import compact_handle
from civicflow.plans.posts import author_key, monitor_posts
from civicflow.plans.warehouse import warehouse_table
from civicflow.session import table


def stored_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Monitored posts as published to the warehouse. The monitor runs only if none were published for ``tables``."""
    found = warehouse_table(spark, "posts").read(tag=tables.rstrip("/"))
    return monitor_posts(spark, tables) if found is None else found


def posts_with_contacts(posts: DataFrame, social: DataFrame, contacts: DataFrame, entity_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """A row for each post and contact whose handle wrote it; posts of no contact have null contact columns.

    ``tags`` lists the distinct names of the contact's tags in order. They are
    gathered only for contacts who wrote a post.
    """
    authors = posts.select(author_key(F.col("userName")).alias("author")).distinct()
    writers = social.select(author_key(compact_handle("twitter_handle_9")).alias("author"), F.col("entity_id").alias("contact_id")).distinct()
    writers = writers.join(authors, "author", "left_semi").join(contacts.select(
        F.col("id").alias("contact_id"), "contact_type", compact_handle("contact_sub_type").alias("contact_sub_type"), "display_name"
    ), "contact_id")
    held = (
        entity_tags.select(F.col("entity_id").alias("contact_id"), "tag_id").join(writers, "contact_id", "left_semi")
        .join(tags.select(F.col("id").alias("tag_id"), "name"), "tag_id")
        .groupBy("contact_id").agg(F.array_sort(F.collect_set("name")).alias("tags"))
    )
    return posts.withColumn("author", author_key(F.col("userName"))).join(writers.join(held, "contact_id", "left"), "author", "left").select(
        "tweetID", "contact_id", "datetime", "userName", "text", "contact_type", "contact_sub_type", "display_name",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
    )


def monitored_posts_by_contact(spark: SparkSession, tables: str) -> DataFrame:
    """The stored monitored posts with the contact, contact type and tags behind each author."""
    return posts_with_contacts(stored_posts(spark, tables), *[
        table(spark, tables, name) for name in ("social_media", "contacts", "entity_tags", "tags")
    ])
