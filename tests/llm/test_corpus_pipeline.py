"""Stages of the corpus pipeline on rows with missing or repeated values. All texts are made up for the tests."""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string"


def test_texts_stay_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "ash birch cedar", None), (2, "12 !", None), (3, None, None), (4, "é", None)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def words(start, n=40):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_rows_with_repeated_or_missing_ids_are_judged_by_their_texts(spark, tmp_path):
    a, b, c, leak = words(0), words(100), words(200), words(300)
    rows = [(1, a), (5, a), (5, b), (5, b), (7, c), (7, leak), (None, a), (None, c), (None, words(400)), (None, words(400)), (None, leak + " x")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (5, b), (7, c), (7, leak), (None, words(400))])
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter(r for r in rows if leak not in r[1])


CLASHING = "doc_id bigint, text string, lang string, score string, lang_pred string, _row string, row int, rest int, _text string, class_id int"


def small_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words(300))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_keeps_its_input_columns(spark, tmp_path):
    extra = ("s", "p", "r", 1, 2, "t", 3)
    rows = [(i, words(i * 100), "en", *extra) for i in range(12)] + [(20, words(0), "en", *extra), (21, None, None, *extra)]
    tables = small_tables(spark, tmp_path, rows, [(i, 1, 0) for i in range(12)])
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == [f.split()[0] for f in CLASHING.split(", ")]
    assert {tuple(r) for r in docs.collect()} == {r for r in rows[:12] if r[0] != 3}
    tokens = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in tokens.collect()} == {i for i in range(12) if i != 3}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, small_tables(spark, tmp_path, [], [])).isEmpty()
