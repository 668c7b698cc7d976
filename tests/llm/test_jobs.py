"""The corpus jobs against brute force over small tables. All texts and addresses are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from civicflow.llm import jobs
from civicflow.llm.decontamination import benchmark_leaks
from civicflow.llm.url_filter import judge_urls

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture
def documents(spark, tmp_path):
    """Write texts as the table ``documents`` and return its folder."""

    def write(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        rows.withColumn("score", F.lit("mine")).withColumn("w", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write


def test_places_of_license_phrases(spark, documents):
    rng = random.Random(4)
    parts = [*PHRASES, "CC-BY-NC", "cc by", "nc", "Apache License, Version", "2", "license", "\u00e9t\u00e9", "...", "under the"]
    texts = [None, "", "!!"] + [" ".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(300)]
    texts += texts[-5:]
    found = {r.doc_id: r for r in jobs.document_licenses(spark, documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for p, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_thousands_of_listed_places(spark):
    rng = random.Random(5)
    hosts = [f"{a}{b}.{top}" for a in "abcdefghij" for b in range(60) for top in ("com", "org", "net")]
    rules = {(rng.choice(["", "www."]) + h, rng.choice(["/", "/en/", "/en/x", "/de"])): rng.choice(["allow", "block"]) for h in hosts * 2}
    urls = [f"http://{rng.choice(['', 'www.', 'm.www.'])}{rng.choice(hosts + ['other.uk'])}{rng.choice(['', '/', '/en/x1', '/en/', '/de?q'])}"
            for _ in range(3000)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    listed = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    rows = judge_urls(pages, listed).collect()
    assert sorted(r.url for r in rows) == sorted(urls)
    for r in rows:
        labels = r.host.split(".")
        fitting = [(len(h), len(p), v) for h in (".".join(labels[i:]) for i in range(len(labels)))
                   for p in ("/", "/en/", "/en/x", "/de") if (v := rules.get((h, p))) and r.path.startswith(p)]
        assert r.verdict == (max(fitting)[2] if fitting else "allow") and (r.rule is None) == (not fitting)


def test_leaks_equal_shared_shingles(spark):
    rng = random.Random(6)
    items = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))] for _ in range(60)]
    texts = []
    for _ in range(200):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(300))]
        part = list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            part[rng.randrange(len(part))] = "changed"
        at = rng.randrange(len(text) + 1)
        texts.append(text[:at] + part + text[at:])

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
                if len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
