"""Whether members' handles in the CRM still match their profile pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.html import extract_profile_link, handle_from_url
from civicflow.functions.text import canonical_handle
from civicflow.operators.relational import latest_by
from civicflow.plans.handles import member_slugs
from civicflow.session import run_dir, table


def _handle(c: Column) -> Column:
    return F.nullif(canonical_handle(c), F.lit(""))


def page_handles(fetches: DataFrame) -> DataFrame:
    """``(slug, fetched_at, request_id, handle)`` of every successful request, from its last successful attempt."""
    pages = latest_by(
        fetches.where("status = 200").select("slug", "request_id", "attempt", "fetch_id", "fetched_at", "body"),
        ["slug", "request_id"], ["attempt", "fetch_id"],
    )
    links = pages.select("slug", "fetched_at", "request_id", extract_profile_link(F.col("body")).alias("link"))
    return links.select("slug", "fetched_at", "request_id", _handle(handle_from_url(F.col("link"))).alias("handle"))


def handle_freshness(members: DataFrame, social: DataFrame, pages: DataFrame) -> DataFrame:
    """``(id, crm_handle, page_handle, matches, differs_since)`` for each of ``members`` ``(id, slug)``.

    ``differs_since`` is when the first page with a handle was fetched after
    the last one that still matched. ``pages`` are ``page_handles``; they are
    read twice, so hand in a stored table.
    """
    known = social.select(F.col("entity_id").alias("id"), F.col("id").alias("row"), _handle(F.col("twitter_handle_9")).alias("handle"))
    crm = known.where("handle IS NOT NULL").groupBy("id").agg(F.min_by("handle", "row").alias("crm_handle"))
    members = members.select("id", "slug").join(crm, "id", "left")
    when = F.struct("fetched_at", "request_id")
    seen = members.join(pages, "slug").withColumn("at", when)
    newest = seen.groupBy("id").agg(
        F.max_by("handle", "at").alias("page_handle"), F.max(F.when(F.col("handle") == F.col("crm_handle"), F.col("at"))).alias("matched")
    )
    later = seen.where("handle IS NOT NULL").join(newest.select("id", "matched"), "id").where("matched IS NULL OR at > matched")
    changed = later.groupBy("id").agg(F.min("at").alias("changed"))
    matches = F.when(F.col("page_handle").isNotNull(), F.coalesce(F.col("page_handle") == F.col("crm_handle"), F.lit(False)))
    return members.join(newest, "id", "left").join(changed, "id", "left").select(
        "id", "crm_handle", "page_handle", matches.alias("matches"), F.when(~matches, F.col("changed.fetched_at")).alias("differs_since")
    )


def member_handle_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Members' handles in the CRM and on their newest profile page, and since when they differ."""
    members = member_slugs(table(spark, tables, "contacts"))
    fetches = table(spark, tables, "profile_fetches").join(members.select("slug").distinct(), "slug", "left_semi")
    path = f"{run_dir(spark, 'member_handle_freshness')}/page_handles"
    page_handles(fetches).write.parquet(path)
    return handle_freshness(members, table(spark, tables, "social_media"), spark.read.parquet(path))
