"""Properties of whole runs: reruns change nothing, no row is lost, replays are harmless,
results do not depend on partitioning, and streaming runs equal their batch forms."""

from __future__ import annotations

import datetime as dt
import tempfile


from civicflow.plans.constituencies import (
    RELATIONSHIP_COLUMNS, apply_constituency_changes, assign_constituency, constituency_changes,
    eligible_addresses, lookup_rows, refresh_run, relationship_problems,
)
from civicflow.plans.handles import upsert_counts, upsert_handles
from civicflow.plans.posts import monitor_posts_of
from civicflow.session import table
from civicflow.streaming.posts import post_monitor_stream
from civicflow.streaming import file_stream

REL_SCHEMA = (
    "id bigint, contact_id_a bigint, contact_id_b bigint, relationship_type_id int, start_date date, "
    "end_date date, is_active int, description string, is_permission_a_b int, is_permission_b_a int, case_id bigint"
)
D = dt.date(2020, 1, 1)


def small_crm(spark):
    """Contacts 1..6 and constituencies 100, 200, 300, with repeated and odd addresses."""
    addresses = spark.createDataFrame(
        [
            (1, 1, "AB1 2CD"),    # moves 100 -> 200
            (2, 2, "ab12cd"),     # first assignment to 200
            (3, 3, "EF3 4GH"),    # stays in 100
            (4, 4, "EF3 4GH"), (5, 4, " ab1 2cd "),  # two addresses, two constituencies
            (6, 5, "SW1A 1AA"),   # excluded prefix
            (7, 6, None), (8, 6, "N/A"),
            (9, 3, "EF3 4GH"),    # repeated address under a new id
        ],
        "id bigint, contact_id bigint, postal_code string",
    )
    relationships = spark.createDataFrame(
        [
            (10, 1, 100, 16, D, None, 1, "old", 0, 0, None),
            (11, 3, 100, 16, D, None, 1, None, 0, 0, None),
            (12, 4, 300, 16, D, None, 1, None, 0, 0, None),
            (13, 1, 300, 16, D, dt.date(2021, 1, 1), 0, None, 0, 0, None),  # closed history
            (14, 1, 2, 5, D, None, 1, None, 1, 1, None),                     # another type
        ],
        REL_SCHEMA,
    )
    lookup = spark.createDataFrame([("ab12cd", 200), ("ef34gh", 100)], "pcd string, entity_id bigint")
    return addresses, relationships, lookup


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_closes_opens_and_keeps(spark):
    addresses, relationships, lookup = small_crm(spark)
    assigned = assign_constituency(eligible_addresses(addresses), lookup)
    out = apply_constituency_changes(relationships, assigned, run_date=dt.date(2024, 2, 1))
    got = {(r.contact_id_a, r.contact_id_b, r.change, r.is_active) for r in out.collect()}
    assert (1, 100, "closed", 0) in got and (1, 200, "opened", 1) in got
    assert (2, 200, "opened", 1) in got
    assert (3, 100, "unchanged", 1) in got
    assert (4, 300, "closed", 0) in got and (4, 100, "opened", 1) in got and (4, 200, "opened", 1) in got
    assert (1, 2, "unchanged", 1) in got and (1, 300, "unchanged", 0) in got
    opened = sorted(r.id for r in out.where("change = 'opened'").collect())
    assert opened == [15, 16, 17, 18]
    assert out.where("change <> 'opened'").count() == relationships.count()


def test_refresh_rerun_is_a_no_op(spark):
    addresses, relationships, lookup = small_crm(spark)
    assigned = assign_constituency(eligible_addresses(addresses), lookup)
    once = apply_constituency_changes(relationships, assigned).select(*RELATIONSHIP_COLUMNS)
    twice = apply_constituency_changes(once, assigned)
    assert twice.where("change <> 'unchanged'").count() == 0
    assert rows(twice.select(*RELATIONSHIP_COLUMNS)) == rows(once)


def test_change_set_does_not_depend_on_partitioning(spark):
    addresses, relationships, lookup = small_crm(spark)
    a = constituency_changes(addresses, lookup, relationships)
    b = constituency_changes(addresses.repartition(5), lookup.repartition(3), relationships.repartition(4))
    assert rows(a) == rows(b)


def test_refresh_run_replay_of_a_batch_is_skipped(spark):
    addresses, relationships, lookup = small_crm(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, report = refresh_run(spark, addresses, relationships, lookup, root, batch_id="0")
    again, report2 = refresh_run(spark, addresses, relationships, lookup, root, batch_id="0")
    assert again == path and report2 == {}
    assert report["opened"] == 4 and report["closed"] == 2
    # A later batch sees the contacts as processed and changes nothing.
    path3, report3 = refresh_run(spark, addresses, relationships, lookup, root, batch_id="1")
    assert report3["opened"] == 0 and report3["closed"] == 0
    assert rows(spark.read.parquet(path3)) == rows(spark.read.parquet(path))


def test_upsert_is_idempotent_and_counted(spark):
    existing = spark.createDataFrame(
        [(1, 10, "old", "fb1"), (2, 20, "same", None), (3, 30, None, "fb3")],
        "id bigint, entity_id bigint, twitter_handle_9 string, facebook_10 string",
    )
    incoming = spark.createDataFrame([(10, "new"), (20, "same"), (40, "added")], "entity_id bigint, handle string")
    once = upsert_handles(existing, incoming)
    assert rows(once) == rows(spark.createDataFrame(
        [(1, 10, "new", "fb1"), (2, 20, "same", None), (3, 30, None, "fb3"), (4, 40, "added", None)],
        existing.schema,
    ))
    assert rows(upsert_handles(once, incoming)) == rows(once)
    c = upsert_counts(existing, incoming).collect()[0]
    assert (c.incoming, c.inserted, c.updated, c.unchanged, c.untouched) == (3, 1, 1, 1, 1)


def test_streaming_post_monitor_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handles = table(spark, sf0001, "social_media")
    stream = file_stream(spark, sf0001, "posts.parquet")
    out = post_monitor_stream(spark, stream, handles, root).read()
    want = monitor_posts_of(table(spark, sf0001, "posts"), handles)
    assert rows(out) == rows(want)


def test_a_stream_reads_tables_of_several_files(spark):
    from civicflow.streaming import run_until_caught_up, table_stream

    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(100).repartition(4).write.parquet(f"{tables}/many.parquet")
    spark.range(100, 150).coalesce(1).write.parquet(f"{tables}/more.parquet")
    seen = []

    def keep(batch, batch_id):
        seen.append([r.id for r in batch.collect()])

    for name in ("many", "more"):
        run_until_caught_up(table_stream(spark, tables, name, 1), f"{tables}/_state-{name}", keep)
    assert len(seen) == 5 and sorted(i for batch in seen for i in batch) == list(range(150))


def test_a_run_stopped_before_its_state_keeps_its_report(spark, monkeypatch):
    import pytest

    from civicflow.sources.snapshots import KeyState

    addresses, relationships, lookup = small_crm(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = refresh_run(spark, addresses, relationships, lookup, f"{root}/whole")[1]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyState, "record", stop)
        refresh_run(spark, addresses, relationships, lookup, f"{root}/stopped")
    path, report = refresh_run(spark, addresses, relationships, lookup, f"{root}/stopped")
    assert report == whole and report["opened"] > 0
    assert refresh_run(spark, addresses, relationships, lookup, f"{root}/stopped")[0] == path


def test_warehouse_tables_are_replaced_and_survive_a_failed_run(spark):
    import pytest

    from civicflow.plans.warehouse import publish
    from civicflow.sources.snapshots import SnapshotTable
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(spark, spark.range(5), "numbers", root)
    publish(spark, spark.range(7), "numbers", root)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id")), "numbers", root)
    assert SnapshotTable(spark, f"{root}/numbers").read().count() == 7


def test_relationship_problems_send_no_whole_table_to_every_task(spark):
    relationships = spark.createDataFrame(
        [(1, 10, 20, 16, dt.date(2020, 1, 1), None, 1), (2, 10, 99, 16, dt.date(2020, 1, 1), None, 1)],
        "id bigint, contact_id_a bigint, contact_id_b bigint, relationship_type_id int, start_date date, end_date date, is_active int",
    )
    contacts = spark.createDataFrame([(10, 0), (20, 1)], "id bigint, is_deleted int")
    found = relationship_problems(relationships, contacts)
    assert sorted((r.id, r.problem) for r in found.collect()) == [
        (1, "deleted_constituency"), (1, "duplicate_active"), (2, "duplicate_active"), (2, "unknown_contact"),
    ]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
