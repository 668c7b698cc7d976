"""Physical plans: no cartesian products, no row-at-a-time Python, filters pushed into scans.

Only the profile-page link extractor and the near-duplicate signature use
Python, and both run as Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import importlib

import pytest

from tests.test_reference_sql import JOBS
PLAIN_JOBS = [(j, m) for j, m in JOBS if not m.startswith("civicflow.streaming")]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_monitor_pushes_the_date_filter_and_prunes_columns(spark, sf0001, capsys):
    from civicflow.plans.posts import monitor_posts_of
    from civicflow.session import table

    df = monitor_posts_of(table(spark, sf0001, "posts"), table(spark, sf0001, "social_media"))
    plan = plan_of(df, capsys)
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "posts.parquet" in block]
    assert any("GreaterThanOrEqual(posted_at" in b for b in scans)
    assert all("lang" not in b.split("ReadSchema:")[-1] for b in scans)


def test_dimension_tables_are_broadcast(spark, sf0001, capsys):
    from civicflow.plans.warehouse import tag_info
    from civicflow.session import table

    df = tag_info(table(spark, sf0001, "entity_tags"), table(spark, sf0001, "tags"))
    assert "BroadcastHashJoin" in plan_of(df, capsys)


def test_counting_repeated_posts_reads_no_text(spark, sf0001, capsys):
    from civicflow.plans.posts import post_duplicate_audit

    assert "text" not in plan_of(post_duplicate_audit(spark, sf0001), capsys).split("ReadSchema:")[1].splitlines()[0]
