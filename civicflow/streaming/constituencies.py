"""Constituency assignment over addresses arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import normalize_postcode
from civicflow.plans.constituencies import eligible_addresses, lookup_rows, refresh_run
from civicflow.session import run_dir, table
from civicflow.sources.snapshots import KeyState
from civicflow.streaming import run_until_caught_up, table_stream


def assignment_stream(spark: SparkSession, addresses: DataFrame, lookup: DataFrame, root: str) -> str:
    """Match each streamed (contact, normalised postcode) pair once and record it.

    Deduplication state lives in Spark's state store under the checkpoint;
    the file sink records every handled pair, matched or not, exactly once.
    Returns the folder of handled pairs.
    """
    pairs = eligible_addresses(addresses).select(
        "contact_id", normalize_postcode("postal_code").alias("pcd")
    ).dropDuplicates(["contact_id", "pcd"])
    handled = pairs.join(lookup.select("pcd", "entity_id").distinct(), "pcd", "left")
    out = f"{root}/handled"
    query = (
        handled.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return out


def streaming_constituency_assignment(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Distinct (contact, constituency) pairs reached by the streamed addresses."""
    root = root or run_dir(spark, "streaming_constituency_assignment")
    lookup = lookup_rows(table(spark, tables, "postcode_directory"), table(spark, tables, "constituency_areas"))
    out = assignment_stream(spark, table_stream(spark, tables, "addresses"), lookup, root)
    return spark.read.parquet(out).where(F.col("entity_id").isNotNull()).select("contact_id", "entity_id").distinct()


def incremental_stream(spark: SparkSession, addresses: DataFrame, relationships: DataFrame,
                       lookup: DataFrame, root: str) -> KeyState:
    """Run the constituency refresh once per arriving batch of addresses.

    Each batch skips contacts already seen, writes a new relationship
    snapshot, and only then records its contacts as seen; a batch already
    recorded is skipped on replay.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_run(spark, batch, relationships, lookup, root, batch_id=str(batch_id))

    run_until_caught_up(addresses, f"{root}/_checkpoint", handle)
    return KeyState(spark, f"{root}/seen_contacts", "contact_id bigint")


def incremental_constituency_update(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Seen-contact state after a restartable run over all arriving addresses."""
    root = root or run_dir(spark, "incremental_constituency_update")
    lookup = lookup_rows(table(spark, tables, "postcode_directory"), table(spark, tables, "constituency_areas"))
    state = incremental_stream(
        spark, table_stream(spark, tables, "addresses"), table(spark, tables, "relationships"), lookup, root
    )
    return state.keys_or_empty()
