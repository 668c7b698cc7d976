"""Contact data quality: clusters of live contacts that are probably the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import canonical_handle, strip_ws, trim_ws
from civicflow.operators.components import connected_components, star_edges
from civicflow.session import table


def duplicate_clusters(contacts: DataFrame, social: DataFrame, addresses: DataFrame) -> DataFrame:
    """``(contact_id, cluster_id, size)`` for live contacts linked, transitively, by a shared handle
    or a shared first name, last name and postcode; clusters of one are left out."""
    live = contacts.where(F.col("is_deleted") == 0)
    live_ids = live.select(F.col("id").alias("entity_id"))
    handles = social.join(live_ids, "entity_id", "left_semi").select(
        F.col("entity_id").alias("contact_id"), canonical_handle(F.col("twitter_handle_9")).alias("handle")
    ).where(F.col("handle").isNotNull() & (F.col("handle") != ""))
    named = live.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        F.col("id").alias("contact_id"),
        F.lower(trim_ws(F.col("first_name"))).alias("fn"),
        F.lower(trim_ws(F.col("last_name"))).alias("ln"),
    )
    places = addresses.select("contact_id", F.lower(strip_ws(F.col("postal_code"))).alias("pc")).where(
        F.col("pc").isNotNull() & (F.col("pc") != "")
    )
    name_place = named.join(places, "contact_id")
    edges = star_edges(handles, ["handle"], "contact_id").unionByName(
        star_edges(name_place, ["fn", "ln", "pc"], "contact_id")
    )
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("contact_id"), F.col("component").alias("cluster_id"), "size"
    )


def duplicate_contact_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of live contacts that are probably the same person."""
    return duplicate_clusters(
        table(spark, tables, "contacts"), table(spark, tables, "social_media"), table(spark, tables, "addresses")
    )
