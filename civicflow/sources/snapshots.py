"""Versioned snapshot tables, append-only key state and run reports.

File tables cannot ``DELETE`` rows, and overwriting a path that the same plan
reads from would destroy the input. A :class:`SnapshotTable` therefore writes
every version to a new folder and only then appends one row to a small
manifest; readers take the newest version named there. A failed write leaves
the manifest, and so the current version, untouched.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST_SCHEMA = "version string, path string, tag string, written_at timestamp"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class SnapshotTable:
    """A table replaced whole on each write, keeping every earlier version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        return read_or_none(self.spark, self.manifest_path)

    def versions(self) -> list[dict]:
        m = self._manifest()
        if m is None:
            return []
        return [r.asDict() for r in m.orderBy("version").collect()]

    def has_tag(self, tag: str) -> bool:
        m = self._manifest()
        return m is not None and m.where(F.col("tag") == tag).limit(1).count() > 0

    def current_path(self, tag: str | None = None) -> str | None:
        """Folder of the newest version, or with ``tag`` of the newest one written under it."""
        m = self._manifest()
        if m is None:
            return None
        if tag is not None:
            m = m.where(F.col("tag") == tag)
        row = m.orderBy(F.col("version").desc()).select("path").first()
        return None if row is None else row["path"]

    def read(self, tag: str | None = None) -> DataFrame | None:
        path = self.current_path(tag)
        return None if path is None else self.spark.read.parquet(path)

    def write(self, df: DataFrame, tag: str | None = None) -> str:
        """Write ``df`` as the new current version and return its folder."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/v-{version}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, tag)], "version string, path string, tag string"
        ).withColumn("written_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return path


class KeyState:
    """Append-only table of processed keys, recorded batch by batch.

    Each record carries its batch id, so replaying a batch after a failure
    cannot add it twice, and reading the state deduplicates keys.
    """

    def __init__(self, spark: SparkSession, root: str, key_schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_schema = key_schema
        self.key_cols = [f.strip().split()[0] for f in key_schema.split(",")]

    def _raw(self) -> DataFrame | None:
        return read_or_none(self.spark, self.root)

    def keys(self) -> DataFrame | None:
        raw = self._raw()
        if raw is None:
            return None
        return raw.select(*self.key_cols).distinct()

    def keys_or_empty(self) -> DataFrame:
        keys = self.keys()
        if keys is None:
            return self.spark.createDataFrame([], self.key_schema)
        return keys

    def has_batch(self, batch_id: str) -> bool:
        raw = self._raw()
        return raw is not None and raw.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def record(self, keys: DataFrame, batch_id: str) -> None:
        if self.has_batch(batch_id):
            return
        (keys.select(*self.key_cols).distinct()
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").parquet(self.root))


def incremental_run(
    spark: SparkSession,
    batch: DataFrame,
    state_path: str,
    fn: Callable[[DataFrame], object],
    key: str | Sequence[str] = "contact_id",
    key_schema: str = "contact_id bigint",
    batch_id: str = "0",
):
    """Process only the rows of ``batch`` whose key was not handled before, then record their keys.

    ``fn`` receives the unseen rows and must finish its own writes before it
    returns; keys are recorded only afterwards, so a failed run leaves the
    state unchanged and is simply repeated. Every row of an unseen key is
    passed on, including all addresses of a new contact, and keys whose rows
    led to no change are recorded too. A batch id already recorded is not
    run again. Returns what ``fn`` returned, or None for a replayed batch.
    """
    state = KeyState(spark, state_path, key_schema)
    if state.has_batch(batch_id):
        return None
    keys = [key] if isinstance(key, str) else list(key)
    seen = state.keys()
    fresh = batch if seen is None else batch.join(seen, keys, "left_anti")
    result = fn(fresh)
    state.record(fresh.select(*keys), batch_id)
    return result


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Truncate-and-load a warehouse table at ``path`` and return its row count.

    The count is taken from the written table, so it reports what readers see.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).count()


def scan_table(df: DataFrame, limit: int = 10000, order_by: list[str] | None = None) -> DataFrame:
    """Read at most ``limit`` rows of a table; with ``order_by`` the rows are the first in that order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit)


def write_report(spark: SparkSession, root: str, name: str, values: dict) -> None:
    """Record a run report (counts and the like) as a one-line JSON file."""
    payload = json.dumps(values, default=str, sort_keys=True)
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{root.rstrip('/')}/_reports/{name}")


def read_report(spark: SparkSession, root: str, name: str) -> dict:
    row = spark.read.text(f"{root.rstrip('/')}/_reports/{name}").first()
    return json.loads(row["value"])
