"""Differences between two releases of the postcode directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import normalize_postcode
from civicflow.plans.constituencies import eligible_addresses
from civicflow.session import run_dir, table


def release_diff(old: DataFrame, new: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per postcode and change: ``appeared``, ``changed`` or ``terminated``, with the contacts who live there."""
    before, after = (
        d.select("pcd", F.col("pcon").alias(f"{s}_pcon"), F.col("doterm").alias(f"{s}_doterm"), F.lit(True).alias(f"in_{s}"))
        for s, d in (("old", old), ("new", new))
    )
    both = F.col("in_old").isNotNull() & F.col("in_new").isNotNull()
    ended = F.col("in_old").isNotNull() & F.col("old_doterm").isNull() & (F.col("in_new").isNull() | F.col("new_doterm").isNotNull())
    changes = F.array_compact(F.array(
        F.when(F.col("in_old").isNull(), "appeared"),
        F.when(both & ~F.col("old_pcon").eqNullSafe(F.col("new_pcon")), "changed"),
        F.when(ended, "terminated"),
    ))
    found = before.join(after, "pcd", "full").select("pcd", F.explode(changes).alias("change"), "old_pcon", "new_pcon")
    living = eligible_addresses(addresses).select(normalize_postcode("postal_code").alias("_pcd"), "contact_id").distinct()
    counts = living.groupBy("_pcd").agg(F.count("contact_id").alias("contacts"))
    return found.withColumn("_pcd", normalize_postcode("pcd")).join(counts, "_pcd", "left").select(
        "pcd", "change", "old_pcon", "new_pcon", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts")
    )


def postcode_directory_release_diff(spark: SparkSession, tables: str) -> DataFrame:
    """What the next directory release changes; also writes the contacts who live at these postcodes."""
    old, new, addresses = (table(spark, tables, n) for n in ("postcode_directory", "postcode_directory_next", "addresses"))
    root = run_dir(spark, "postcode_directory_release_diff")
    release_diff(old, new, addresses).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    places = changes.select(normalize_postcode("pcd").alias("postcode")).distinct()
    living = eligible_addresses(addresses).select("contact_id", normalize_postcode("postal_code").alias("postcode"))
    living.join(places, "postcode", "left_semi").distinct().write.parquet(f"{root}/contacts")
    return changes
