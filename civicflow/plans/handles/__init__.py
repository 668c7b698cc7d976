"""Social handles of members, taken from their landed profile pages and upserted by contact.

A member's profile page is keyed by a slug built from the CRM names. The
handle is read from a link in a fixed position of the page's profile block;
incoming handles then replace or add rows of the handle table, and every
other row survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.html import extract_profile_link, handle_from_url
from civicflow.functions.members import MEMBER_SUFFIX_ID, profile_slug
from civicflow.functions.text import canonical_handle, strip_ws
from civicflow.operators.ids import assign_ids
from civicflow.operators.relational import latest_by
from civicflow.plans.members import member_contacts
from civicflow.session import run_dir, table
from civicflow.sources.snapshots import SnapshotTable, write_report


def member_slugs(contacts: DataFrame, suffix_id: int = MEMBER_SUFFIX_ID) -> DataFrame:
    """Lower-house members in the CRM with the profile-page key built from their names."""
    return member_contacts(contacts, suffix_id).select(
        "id", "first_name", "last_name", profile_slug(F.col("first_name"), F.col("last_name")).alias("slug")
    )


def member_profile_slugs(spark: SparkSession, tables: str) -> DataFrame:
    """Members of the lower house with their profile-page slugs."""
    return member_slugs(table(spark, tables, "contacts"))


def profile_pages(responses: DataFrame) -> DataFrame:
    """Successful profile-page responses ``(id, slug, fetched_at, body)``."""
    return responses.where((F.col("endpoint") == "profile") & (F.col("status") == 200)).select(
        "id", "slug", "fetched_at", "body"
    )


def profile_links_of(pages: DataFrame) -> DataFrame:
    """``(id, slug, link)`` for every page; ``link`` is null where the page has none."""
    return pages.select("id", "slug", extract_profile_link(F.col("body")).alias("link"))


def profile_handles_of(links: DataFrame, prefix: str = "https://twitter") -> DataFrame:
    """``(id, slug, handle)`` for links on the expected host; other links give no row."""
    return links.select("id", "slug", handle_from_url(F.col("link"), prefix).alias("handle")).where(
        F.col("handle").isNotNull()
    )


def profile_links(spark: SparkSession, tables: str) -> DataFrame:
    """Profile link of each landed profile page."""
    return profile_links_of(profile_pages(table(spark, tables, "responses")))


def profile_handles(spark: SparkSession, tables: str) -> DataFrame:
    """Handle read from each profile page's link, when it points at the expected host."""
    return profile_handles_of(profile_links(spark, tables))


def incoming_handles(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """``(entity_id, handle)`` for members whose latest profile page yields a non-empty handle.

    Only each slug's latest page is parsed; a malformed page gives no handle.
    """
    slugs = member_slugs(contacts).where(F.col("slug").isNotNull())
    latest = latest_by(
        profile_pages(responses).where(F.col("slug").isNotNull()).join(slugs.select("slug").distinct(), "slug", "left_semi"),
        ["slug"], ["fetched_at", "id"],
    )
    handles = profile_handles_of(profile_links_of(latest)).where(F.col("handle") != "")
    return slugs.join(handles.select("slug", "handle"), "slug").select(F.col("id").alias("entity_id"), "handle")


def upsert_handles(existing: DataFrame, incoming: DataFrame, handle_col: str = "twitter_handle_9") -> DataFrame:
    """Merge ``incoming`` ``(entity_id, handle)`` into the handle table by ``entity_id``.

    Rows of incoming contacts take the incoming handle and keep their other
    columns; incoming contacts without a row get a new one, with ids
    continuing densely after the largest id in ``entity_id`` order; all other
    rows are unchanged. Incoming ``entity_id`` values must be unique.
    """
    cols = existing.columns
    inc = incoming.select("entity_id", F.col("handle").alias("_incoming"))
    updated = existing.join(inc, "entity_id", "left").select(
        *[
            F.coalesce(F.col("_incoming"), F.col(c)).alias(c) if c == handle_col else F.col(c)
            for c in cols
        ]
    )
    new = inc.join(existing.select("entity_id"), "entity_id", "left_anti")
    max_id = existing.agg(F.max("id")).first()[0] or 0
    added = assign_ids(new, ["entity_id"], start=max_id + 1).select(
        *[
            F.col("id") if c == "id"
            else F.col("entity_id") if c == "entity_id"
            else F.col("_incoming").alias(c) if c == handle_col
            else F.lit(None).cast(existing.schema[c].dataType).alias(c)
            for c in cols
        ]
    )
    return updated.unionByName(added)


def upsert_counts(existing: DataFrame, incoming: DataFrame, handle_col: str = "twitter_handle_9") -> DataFrame:
    """One row: incoming handles, and of those inserted, updated and unchanged; rows left untouched.

    A null handle differs from any text.
    """
    inc = incoming.select("entity_id", F.col("handle").alias("_incoming"))
    cur = existing.select("entity_id", F.col(handle_col).alias("_current"), F.lit(True).alias("_has_row"))
    per_incoming = inc.join(cur, "entity_id", "left").groupBy("entity_id").agg(
        F.max("_has_row").alias("_has_row"),
        F.max(~F.col("_current").eqNullSafe(F.col("_incoming"))).alias("_differs"),
    ).select(
        F.when(F.col("_has_row").isNull(), "inserted").when(F.col("_differs"), "updated")
        .otherwise("unchanged").alias("kind")
    )
    untouched = cur.join(inc, "entity_id", "left_anti").select(F.lit("untouched").alias("kind"))
    tagged = per_incoming.unionByName(untouched)

    def n(*kinds: str):
        return F.count(F.when(F.col("kind").isin(*kinds), F.lit(1))).cast("bigint")

    return tagged.agg(
        n("inserted", "updated", "unchanged").alias("incoming"),
        n("inserted").alias("inserted"),
        n("updated").alias("updated"),
        n("unchanged").alias("unchanged"),
        n("untouched").alias("untouched"),
    )


def refresh_handles(contacts: DataFrame, responses: DataFrame, social: DataFrame) -> DataFrame:
    """The handle table after enriching members' handles from their profile pages."""
    return upsert_handles(social, incoming_handles(contacts, responses))


def refresh_member_handles(spark: SparkSession, tables: str) -> DataFrame:
    """Handle table after the refresh, written as a new snapshot with a report of its counts."""
    contacts, responses, social = (table(spark, tables, n) for n in ("contacts", "responses", "social_media"))
    root = run_dir(spark, "refresh_member_handles")
    incoming = incoming_handles(contacts, responses).checkpoint(eager=True)
    path = SnapshotTable(spark, f"{root}/social_media").write(upsert_handles(social, incoming))
    write_report(spark, root, "upsert", upsert_counts(social, incoming).first().asDict())
    return spark.read.parquet(path)


def handle_upsert_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of a handle refresh: inserted, updated, unchanged, untouched."""
    contacts, responses, social = (table(spark, tables, n) for n in ("contacts", "responses", "social_media"))
    return upsert_counts(social, incoming_handles(contacts, responses))


def handle_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Handles claimed by two or more contacts once normalised, one row per claimant."""
    social = table(spark, tables, "social_media")
    pairs = social.select(canonical_handle(F.col("twitter_handle_9")).alias("handle"), "entity_id").where(
        F.col("handle").isNotNull() & (F.col("handle") != "")
    ).distinct()
    counts = pairs.groupBy("handle").agg(F.count(F.lit(1)).cast("bigint").alias("n_contacts")).where(
        F.col("n_contacts") >= 2
    )
    return pairs.join(counts, "handle").select("handle", "entity_id", "n_contacts")


def members_without_handles(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-house members with no usable handle, and whether they have a handle row at all."""
    members = member_contacts(table(spark, tables, "contacts"), MEMBER_SUFFIX_ID).select("id", "display_name")
    social = table(spark, tables, "social_media")
    per_entity = social.groupBy(F.col("entity_id").alias("id")).agg(
        F.max(F.col("twitter_handle_9").isNotNull() & (strip_ws(F.col("twitter_handle_9")) != "")).alias("_usable")
    )
    return members.join(per_entity, "id", "left").where(~F.coalesce(F.col("_usable"), F.lit(False))).select(
        "id", "display_name", F.when(F.col("_usable").isNull(), "no_row").otherwise("blank").alias("reason")
    )
