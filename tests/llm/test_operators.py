"""Corpus operators against brute-force versions, exact round trips and held-out rows.

All texts, addresses and vectors here are made up for the tests.
"""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm import bpe, licenses, near_duplicates, nearest
from civicflow.llm.batches import shingle_hashes, word_hashes
from civicflow.llm.decontamination import benchmark_leaks
from civicflow.llm.language_id import FEATURES, LanguageModel, predict_language, train_language_model
from civicflow.llm.quality import score_quality, train_quality_model
from civicflow.llm.sampling import bounded_sample
from civicflow.llm.sharding import layout, shard_documents, with_new_shard
from civicflow.llm.toxicity import score_toxicity, train_toxicity_model
from civicflow.llm.url_filter import judge_urls
from civicflow.session import BATCH_CONF

DOCS = "doc_id bigint, text string"


def prose(seed, n, words="ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew"):
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + rng.choice("abcdefgh") for _ in range(n))


def batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])


@pytest.mark.parametrize("operator", [
    lambda docs: predict_language(docs, LanguageModel(["en"], np.ones(FEATURES), np.zeros((FEATURES, 1)), 1.0)),
    lambda docs: train_language_model(docs.withColumn("lang", F.lit("en"))),
    lambda docs: bpe.encode_texts(docs, b""),
    near_duplicates.similar_texts,
], ids=["predict_language", "train_language_model", "encode_texts", "similar_texts"])
def test_whole_texts_go_to_python_in_small_batches(spark, operator):
    session = spark.newSession()
    operator(session.createDataFrame([(1, "ash birch cedar")], DOCS))
    texts = session.range(0, 60, 1, 1).select(F.repeat(F.lit("ash "), 50_000).alias("text"))
    sizes = [r.size for r in texts.mapInArrow(batch_sizes, "size bigint").collect()]
    assert sum(sizes) >= 60 * 200_000 and max(sizes) < 1_500_000


def test_a_batch_limit_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(BATCH_CONF, "2m")
    bpe.encode_texts(session.createDataFrame([(1, "ash birch cedar")], DOCS), b"")
    assert session.conf.get(BATCH_CONF) == "2m"


def test_words_of_a_batch():
    texts = pa.array(["One two, THREE", None, "", "one", "Été 4x"])
    words, at = word_hashes(texts)
    assert np.diff(at).tolist() == [3, 0, 0, 1, 2]
    assert words[0] == words[3] and words[0] != words[1]
    shingles, starts = shingle_hashes(pa.array(["a b c", "x", "a b c d"]), 3)
    assert np.diff(starts).tolist() == [1, 0, 2] and shingles[0] == shingles[1]


def test_leaks_are_verified_and_odd_rows_are_harmless(spark):
    item, other = prose(1, 30), prose(2, 30)
    long = f"{prose(3, 5000)} {item.upper()} {prose(4, 5000)}"
    half = " ".join(item.split()[:15]) + " " + prose(5, 50)
    docs = spark.createDataFrame([(1, long), (1, long), (2, half), (3, None), (4, ""), (None, item), (5, prose(6, 40))], DOCS)
    docs = docs.withColumn("item", F.lit(1)).withColumn("w", F.lit(2))
    items = spark.createDataFrame([(7, item), (7, item), (8, other), (9, None), (10, "too short")], "item_id bigint, text string")
    found = benchmark_leaks(docs, items).collect()
    assert Counter((r.doc_id, r.item_id, r.containment) for r in found) == {(1, 7, 1.0): 2, (None, 7, 1.0): 1}
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_the_longest_listed_place_decides(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://b.A.net/en/1?q": ("b.a.net", "/en/1", "a.net/en/", "allow"),
        "http://a.net/en/xy": ("a.net", "/en/xy", "a.net/en/x", "block"),
        "https://a.net/de": ("a.net", "/de", "net/", "block"),
        "https://a.net": ("a.net", "", None, "allow"),
        "https://anet/": ("anet", "/", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None]], "url string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_license_phrases_and_altered_notices(spark):
    gpl = "Licensed under the new GNU General Public License, version 3."
    docs = spark.createDataFrame(
        [(1, "x Under the MIT license, under the MIT License"), (2, gpl), (3, None), (4, ""), (5, "mit license under the"), (None, "CC BY-NC")], DOCS
    )
    rows = {r.doc_id: r for r in licenses.license_notices(spark, docs, licenses.TEMPLATES).collect()}
    assert [(n.label, n.start) for n in rows[1].notices] == [("mit", 1), ("mit", 5)]
    assert [(n.label, n.exact) for n in rows[2].notices] == [("gpl-3", False)] and rows[2].notices[0].similarity < 1
    assert not rows[3].notices and rows[3].n_words == 0 and not rows[4].notices and not rows[5].notices
    assert rows[None].notices[0].label == "cc-by-nc"
    short = [licenses.Template("mit", "mit terms", exact=True), licenses.Template("none", ""), licenses.TEMPLATES[2]]
    terms = spark.createDataFrame([(1, "released with MIT terms, or CC-BY-NC"), (2, "mit and terms")], DOCS)
    found = {r.doc_id: [(n.label, n.start, n.length) for n in r.notices] for r in licenses.license_notices(spark, terms, short).collect()}
    assert found == {1: [("mit", 2, 2), ("cc-by-nc", 5, 3)], 2: []}


def test_language_and_its_odd_cases(spark):
    a, b = "ka ki ku ke ko", "sli slo sla sle slu"
    rows = [(i, prose(i, 40, a if i % 2 else b), "a" if i % 2 else "b") for i in range(80)]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string")
    model = train_language_model(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, None), (101, "12 !", None), (102, "", "a")], docs.schema)
    found = {r.doc_id: r for r in predict_language(docs.where("doc_id >= 60").unionByName(odd), model).collect()}
    assert all(found[i].lang_pred == ("a" if i % 2 else "b") for i in range(60, 80))
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"}
    empty = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in predict_language(docs, empty).collect()} == {"und"}


def test_samples_hold_the_smallest_hashes_of_each_group(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 7 > 0, "common").alias("label"))
    hashed = rows.dropna().select("label", "id", F.xxhash64("id").alias("hash")).toPandas().sort_values("hash")
    expected = {(r.label, r.id) for r in hashed.groupby("label").head(1500).itertuples()}
    found = [tuple(r) for r in bounded_sample(rows, "label", "id", 1500).select("label", "id").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert bounded_sample(rows.limit(0), "label", "id", 5).count() == 0


def test_quality_rules_find_made_up_junk(spark):
    rows = [(i, prose(i, 60) if i % 3 else "%% && " * 40 + prose(i, 9), int(i % 3 > 0), 9.0) for i in range(240)]
    docs = spark.createDataFrame(rows, f"{DOCS}, quality int, score double")
    model = train_quality_model(docs.where("doc_id < 180"))
    scored = score_quality(docs.where("doc_id >= 180"), model)
    assert scored.columns == ["doc_id", "text", "quality", "score"]
    assert all((r.score >= 0.5) == bool(r.quality) for r in scored.collect())
    assert model.rules and "Python" not in scored._jdf.queryExecution().toString()
    odd = spark.createDataFrame([(1, None), (2, "")], DOCS)
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert {r.score for r in score_quality(odd, train_quality_model(docs.limit(0))).collect()} == {0.5}


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    toxic = [(i, prose(i, 60) + " " + prose(i, 4, "grubble snark")) for i in range(100)]
    mixed = [(i, prose(i, 60) + (" " + prose(i, 4, "grubble snark") if i % 10 == 0 else "")) for i in range(1000, 1400)]
    frames = [spark.createDataFrame(rows, DOCS) for rows in (toxic[:80], mixed)]
    model = train_toxicity_model(*frames, prior=0.1)
    tests = spark.createDataFrame([*toxic[80:], *[(i, prose(i, 60)) for i in range(2000, 2050)], (3000, None), (3001, "")], DOCS)
    assert all((r.score >= 0.5) == (r.doc_id < 100) for r in score_toxicity(tests, model).collect())
    nothing = train_toxicity_model(frames[0].limit(0), frames[1], prior=0.1)
    assert max(r.score for r in score_toxicity(tests, nothing).collect()) < 0.5


@pytest.mark.parametrize("percent", [5, 15, 30])
def test_toxic_texts_are_found_however_common_they_are(spark, percent):
    # The insults are made-up words.
    toxic = [(i, prose(i, 60) + " " + prose(i, 4, "grubble snark")) for i in range(100)]
    mixed = [(i, prose(i, 60) + (" " + prose(i, 4, "grubble snark") if i % 100 < percent else "")) for i in range(1000, 1400)]
    tests = spark.createDataFrame([*toxic[80:], *[(i, prose(i, 60)) for i in range(2000, 2050)]], DOCS)
    for examples in (toxic[:80], toxic[:7]):
        model = train_toxicity_model(*[spark.createDataFrame(rows, DOCS) for rows in (examples, mixed)], prior=percent / 100)
        assert all((r.score >= 0.5) == (r.doc_id < 100) for r in score_toxicity(tests, model).collect())


def test_chunked_encoding_equals_encoding_whole(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN)
    texts = [None, "", prose(1, 900), "it's  we're \n\n 12 " * 300, "x" * 3000 + " " * 900 + "y " * 900, "é\t\n b" * 900, "a'" * 2000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[3]])], DOCS)
    encoded = bpe.encode_texts(docs, ranks, chunk=500, overlap=60)
    rows = encoded.withColumn("back", bpe.decode(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = [*texts, texts[3]][r.doc_id] or ""
        assert list(r.ids) == whole.encode_ordinary(text) and bytes(r.back).decode() == text
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_decoding_in_blocks_keeps_nulls_and_empty_rows():
    data, starts = np.frombuffer(b"abbccc", dtype=np.uint8), np.array([0, 1, 3, 3, 6])  # token 2 has no bytes
    rows = pa.array([[9], [0, 1, 3], None, [], [2], [3, 0, 0]], pa.list_(pa.int32()))[1:]
    for block in (1, 2, 100):
        assert bpe.joined_bytes(rows, data, starts, block).to_pylist() == [b"abbccc", None, b"", b"", b"cccaa"]
    assert len(bpe.joined_bytes(rows[:0], data, starts)) == 0


def test_decoding_a_large_batch_takes_little_memory():
    data, starts = np.frombuffer(b"abbccc", dtype=np.uint8), np.array([0, 1, 3, 6])
    rows = pa.array([[0, 1, 2] * 300, None, []] * 4000, pa.list_(pa.int32()))
    found = Counter()
    tracemalloc.start()
    try:
        for part in bpe.decoded(iter([rows[:0], rows]), data, starts):
            found.update(part.to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == {b"abbccc" * 300: 4000, None: 4000, b"": 4000} and peak < rows.nbytes


def test_neighbours_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8)).astype(np.float32)
    x[50:90] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8), (1300, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, centroids=4, share=1.0).collect()
    exact = x.astype(float)
    for q in range(0, 400, 100):
        d = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        got = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [v for _, v in got] == np.lexsort((np.arange(400), d))[:10].tolist()
    assert {r.query_id for r in found} == {0, 100, 200, 300}
    assert nearest.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    # With a small share, some cells are visited by no query.
    few = nearest.nearest_neighbours(vectors, F.col("vec_id") == 200, centroids=4, share=0.2).collect()
    assert len(few) == 10 and {r.query_id for r in few} == {200}


@pytest.mark.parametrize("n", [5, 12])
def test_small_tables_fill_all_ranks(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, F.lit(True)).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(range(n), min(n - 1, 10))


def test_no_group_gathers_all_queries_of_a_cell(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(300, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    rank_block = nearest._rank_block

    def bounded(k):
        rank = rank_block(k)

        def run(queries, entries):
            assert len(queries) < 100 and len(entries) < 100
            return rank(queries, entries)

        return run

    monkeypatch.setattr(nearest, "BLOCK", 50)
    monkeypatch.setattr(nearest, "_rank_block", bounded)
    found = nearest.nearest_neighbours(vectors, F.lit(True), k=3, centroids=1).collect()
    distances = ((x[:, None] - x) ** 2).sum(axis=2)
    np.fill_diagonal(distances, np.inf)
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {
        (q, n + 1, v) for q in range(300) for n, v in enumerate(np.argsort(distances[q])[:3])
    }


def test_cells_come_in_order_of_summed_distance():
    first, second = np.array([3.0, 1.0]), np.array([0.5, 4.0, 1.0])
    assert nearest.cells_by_distance(first, second, np.ones(6, dtype=int), 99) == [3, 5, 0, 2, 4, 1]
    assert nearest.cells_by_distance(first, second, np.array([1, 1, 1, 0, 1, 1]), 2) == [5, 0]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 5)) for i in range(3000)] + [(None, None), (7, "again")], DOCS)
    shards = layout(10)
    rows = shard_documents(docs, shards, with_new_shard(shards)).collect()
    assert all(r.grown_shard in (r.shard, 10) for r in rows) and any(r.grown_shard == 10 for r in rows)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {r["size"] for r in rows if r.doc_id is None} == {16}
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert shard_documents(docs.limit(0), shards).count() == 0
    assert [with_new_shard(layout(n)) for n in (40, 41, 55)] == [layout(n) for n in (41, 42, 56)]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 7])
def test_similar_texts_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, texts = random.Random(9), []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(group * 3 + 1):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(words))] = "new" + str(rng.random())[2:]
            texts.append(" ".join(changed))
    texts += [texts[5]] * 20 + ["two words"] * 3 + ["", None, "!?"]
    sets = []
    for t in texts:
        w = (t or "").replace("!?", "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    alike = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) / len(a | b) >= 0.8] for i, a in enumerate(sets)]
    classes = list(range(len(texts)))
    while classes != (classes := [min([classes[i], *(classes[j] for j in alike[i])]) for i in range(len(texts))]):
        pass
    found = near_duplicates.similar_texts(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (classes[i], len(alike[i])) for i in range(len(texts))}
    assert len(found) == len(texts)
