"""Sources and sinks: exact round trips in fresh folders, and publish-after-write semantics."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from civicflow.sources.snapshots import KeyState, SnapshotTable, scan_table


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def derby() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]};create=true"


# Made-up rows for the tests: quotes, commas, newlines, nulls and accents in text.
PEOPLE = [
    (1, "Ann O'Neil", "line one\nline two", None),
    (2, 'Bo "Bobby" Li', "a, b", 3.5),
    (3, "Zoë", "", -1.0),
    (4, None, None, 0.0),
]
SCHEMA = "id bigint, name string, note string, score double"


def test_snapshot_table_publishes_only_finished_versions(spark, folder):
    snap = SnapshotTable(spark, f"{folder}/t")
    assert snap.read() is None
    first = spark.createDataFrame([(1,), (2,)], "k int")
    snap.write(first, tag="a")
    snap.write(first.where("k = 2"), tag="b")
    assert rows(snap.read()) == [(2,)]
    assert snap.has_tag("a") and not snap.has_tag("c")
    broken = first.select((F.col("k") / F.lit(0)).cast("int").alias("k")).where(F.raise_error("boom").isNull())
    with pytest.raises(Exception):
        snap.write(broken, tag="c")
    assert rows(snap.read()) == [(2,)]
    assert len(snap.versions()) == 2


def test_key_state_records_a_batch_once(spark, folder):
    state = KeyState(spark, f"{folder}/seen", "contact_id bigint")
    assert state.keys() is None and state.keys_or_empty().count() == 0
    keys = spark.createDataFrame([(1,), (1,), (2,)], "contact_id bigint")
    state.record(keys, "0")
    state.record(keys, "0")
    state.record(spark.createDataFrame([(3,)], "contact_id bigint"), "1")
    assert rows(state.keys()) == [(1,), (2,), (3,)]
    assert state.has_batch("1") and not state.has_batch("2")


def test_scan_table_caps_rows(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    assert scan_table(df, 10).count() == 10
    assert [r.k for r in scan_table(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_incremental_run_handles_each_key_once_and_survives_a_failure(spark, folder):
    from civicflow.sources.snapshots import incremental_run

    state = f"{folder}/seen"
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "contact_id bigint, postal_code string")
    got = incremental_run(spark, first, state, lambda df: sorted(tuple(r) for r in df.collect()), batch_id="0")
    assert got == [(1, "a"), (1, "b"), (2, "c")]

    second = spark.createDataFrame([(1, "z"), (3, "d")], "contact_id bigint, postal_code string")

    def failing(df):
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError):
        incremental_run(spark, second, state, failing, batch_id="1")
    got = incremental_run(spark, second, state, lambda df: sorted(tuple(r) for r in df.collect()), batch_id="1")
    assert got == [(3, "d")]
    assert incremental_run(spark, second, state, lambda df: 1 / 0, batch_id="1") is None
