"""Changes read back from fingerprints against a comparison of the paragraphs themselves."""

import random

from pyspark.sql import functions as F

from civicflow.llm.fingerprints import changed_paragraphs, fingerprint, likeness, paragraph_hashes


def hashed(spark, rows):
    texts = spark.createDataFrame(rows, "id int, x string, y string, cells int, found string")
    return texts.select("id", "cells", "found", paragraph_hashes(F.col("x")).alias("before"), paragraph_hashes(F.col("y")).alias("after"))


def test_changes_of_any_number_are_read_back(spark):
    rng = random.Random(2)
    rows = [(0, None, "", 1, "x"), (1, "a", None, 1, "x"), (2, " a \r\n\n a\nb", "b\na", 1, "x")]
    for i, size in enumerate([1, 3, 8, 20, 90, 700], 3):
        x = [f"line {rng.random()}" for _ in range(size)]
        y = [line for line in x if rng.random() < 0.6] + [f"new {rng.random()}" for _ in range(size // 3)]
        rows.append((i, "\n".join(x), "\n".join(y), 1, "x"))
    versions = hashed(spark, rows)
    known = {r.id: r for r in versions.collect()}
    got = {r.id: r for r in changed_paragraphs(versions, "id").collect()}
    assert got.keys() == known.keys()
    for i, r in got.items():
        before, after = set(known[i].before), set(known[i].after)
        assert (set(r.removed), set(r.added)) == (before - after, after - before)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "one\ntwo", "one\ntwo", 1, "x"), (2, "", None, 1, "x"), (3, "one\ntwo", "one\nthree", 1, "x")]
    got = hashed(spark, rows).select("id", fingerprint(F.col("before")) == fingerprint(F.col("after"))).collect()
    assert {tuple(r) for r in got} == {(1, True), (2, True), (3, False)}


def test_likeness_is_the_share_of_common_paragraphs(spark):
    rows = [(1, "a\nb\nc", "a\nb\nd", 1, "x"), (2, "", "", 1, "x"), (3, "a", "b", 1, "x")]
    n = {1: 2, 2: 0, 3: 2}
    for r in hashed(spark, rows).select("id", *[likeness(F.col("before"), F.col("after"), F.lit(k)).alias(f"n{k}") for k in (0, 2)]).collect():
        assert round(r[f"n{n[r.id]}"], 6) == {1: 0.666667, 2: 1.0, 3: 0.0}[r.id]


def test_repeated_keys_and_empty_tables(spark):
    rows = [(None, "a", "b", 1, "x"), (None, "a", "b", 1, "x"), (1, "a\nb", "b", 1, "x")]
    assert sorted((len(r.removed), len(r.added)) for r in changed_paragraphs(hashed(spark, rows), "id").collect()) == [(1, 0), (1, 1)]
    assert changed_paragraphs(hashed(spark, []), "id").isEmpty()
