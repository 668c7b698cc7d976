"""Warehouse snapshots: denormalised copies of CRM tables, replaced whole on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import compact_handle, is_blank_handle
from civicflow.operators.relational import row_audit
from civicflow.session import shared_dir, table
from civicflow.sources.snapshots import SnapshotTable, scan_table, write_report

HANDLE_SCAN_LIMIT = 10000


def clean_handles(social: DataFrame, handle_col: str = "twitter_handle_9") -> DataFrame:
    """Handle rows with a non-empty handle (a handle of only spaces is empty), spaces removed; all columns kept."""
    return social.where(~is_blank_handle(F.col(handle_col))).withColumn(
        handle_col, compact_handle(F.col(handle_col))
    )


def contact_handles(contacts: DataFrame, social: DataFrame) -> DataFrame:
    """Contacts with a non-empty handle: id, type, sub-type, display name and handle.

    Rows are made distinct first and spaces removed afterwards, so two rows
    differing only by spaces both remain.
    """
    handles = social.where(~is_blank_handle(F.col("twitter_handle_9"))).select(
        F.col("entity_id").alias("id"), "twitter_handle_9"
    )
    return (
        contacts.select("id", "contact_type", "contact_sub_type", "display_name")
        .join(handles, "id")
        .distinct()
        .select(
            "id", "contact_type",
            compact_handle(F.col("contact_sub_type")).alias("contact_sub_type"),
            "display_name",
            compact_handle(F.col("twitter_handle_9")).alias("twitter_handle_9"),
        )
    )


def tag_info(entity_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """``(tag_id, name, description)`` once per assignment of a known tag; repeats kept.

    Spark broadcasts the tag table while it is small. Beyond that, it splits
    the shuffled assignments of a tag that holds most of them.
    """
    dim = tags.select(F.col("id").alias("tag_id"), "name", "description")
    return entity_tags.select("tag_id").join(dim, "tag_id")


def warehouse_table(spark: SparkSession, name: str, root: str | None = None) -> SnapshotTable:
    """The lasting warehouse table ``name`` under ``root``, by default the warehouse in the shared folder."""
    return SnapshotTable(spark, f"{root or _warehouse(spark)}/{name}")


def _warehouse(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/civicflow/warehouse"


def publish(spark: SparkSession, df: DataFrame, name: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Replace the warehouse table ``name`` whole, report its row count and return the table.

    ``source`` names the input that the rows come from, so that readers can
    ask for the newest version made from it. If the run fails, readers still
    find the previous version.
    """
    root = root or _warehouse(spark)
    published = spark.read.parquet(warehouse_table(spark, name, root).write(df, tag=source))
    write_report(spark, root, name, {"table": name, "rows": published.count()})
    return published


def warehouse_sync(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Publish the three warehouse tables under their lasting names and report the rows of each."""
    contacts, social = table(spark, tables, "contacts"), table(spark, tables, "social_media")
    published = {
        "twitter_handles": clean_handles(social),
        "contact_info_twitter": contact_handles(contacts, social),
        "tag_info": tag_info(table(spark, tables, "entity_tags"), table(spark, tables, "tags")),
    }
    audits = [
        row_audit(publish(spark, df, name, root)).select(
            F.lit(name).alias("table_name"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "distinct_rows")]
        )
        for name, df in published.items()
    ]
    return audits[0].unionByName(audits[1]).unionByName(audits[2])


def tag_pairs(entity_tags: DataFrame, tags: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs of tags that live contacts have together, with exact counts and their lift.

    A contact's tags meet inside one row, so a tag that most contacts have
    adds no more work than the pairs it is part of.
    """
    live = contacts.where(F.col("is_deleted") == 0).select(F.col("id").alias("entity_id"))
    names = tags.select(F.col("id").alias("tag_id"), "name")
    held = (
        entity_tags.select("entity_id", "tag_id").join(live, "entity_id", "left_semi")
        .join(names, "tag_id", "left_semi").distinct()
    )
    sizes = held.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n")).join(names, "tag_id")
    together = (
        held.groupBy("entity_id").agg(F.collect_list("tag_id").alias("tag_ids"))
        .select("tag_ids", F.explode("tag_ids").alias("tag_a")).select("tag_a", F.explode("tag_ids").alias("tag_b"))
        .where("tag_a < tag_b").groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("together"))
    )
    a, b = (sizes.select(F.col("tag_id").alias(f"tag_{s}"), F.col("name").alias(f"name_{s}"), F.col("n").alias(f"contacts_{s}")) for s in "ab")
    total = live.agg(F.count(F.lit(1)).alias("total"))
    lift = F.col("together") * total.scalar().cast("double") / (F.col("contacts_a") * F.col("contacts_b"))
    return together.join(a, "tag_a").join(b, "tag_b").select(
        "tag_a", "tag_b", "name_a", "name_b", "contacts_a", "contacts_b", "together", lift.alias("lift")
    )


def tag_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Tags assigned together to the same contacts, to find those that overlap or belong together."""
    return tag_pairs(*[table(spark, tables, name) for name in ("entity_tags", "tags", "contacts")])


def warehouse_handles_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse copy of the handle table without empty handles and with spaces removed."""
    return publish(spark, clean_handles(table(spark, tables, "social_media")), "twitter_handles")


def warehouse_contact_handles(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse table of contacts that have a handle."""
    df = contact_handles(table(spark, tables, "contacts"), table(spark, tables, "social_media"))
    return publish(spark, df, "contact_info_twitter")


def warehouse_tag_info(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse table of tag assignments with the tag's name and description."""
    df = tag_info(table(spark, tables, "entity_tags"), table(spark, tables, "tags"))
    return publish(spark, df, "tag_info")


def tag_sizes(tags: DataFrame, entity_tags: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every tag with its assignments and distinct live contacts (0 for unused tags).

    Assignments are first counted per (tag, contact), so the skewed tag is
    combined inside each task before anything is shuffled by tag.
    """
    live = contacts.where(F.col("is_deleted") == 0).select(F.col("id").alias("entity_id"), F.lit(1).alias("_live"))
    per_pair = entity_tags.groupBy("tag_id", "entity_id").agg(F.count(F.lit(1)).alias("_n"))
    per_tag = per_pair.join(live, "entity_id", "left").groupBy("tag_id").agg(
        F.sum("_n").alias("assignments"), F.count("_live").alias("contacts")
    )
    return tags.select(F.col("id").alias("tag_id"), "name").join(per_tag, "tag_id", "left").select(
        "tag_id", "name",
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
        F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
    )


def tag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every tag: assignments and live contacts."""
    return tag_sizes(table(spark, tables, "tags"), table(spark, tables, "entity_tags"), table(spark, tables, "contacts"))


def capped_handle_scan(spark: SparkSession, tables: str, limit: int = HANDLE_SCAN_LIMIT) -> DataFrame:
    """Up to ``limit`` rows of the warehouse handle snapshot, the first by entity_id then id."""
    snapshot = warehouse_handles_snapshot(spark, tables)
    return scan_table(snapshot, limit, order_by=["entity_id", "id"]).select("entity_id", "twitter_handle_9")
