"""Phrase mining against a count of every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from civicflow.llm import collocations as mining

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted_phrase_by_phrase(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if around and 100 * max(around) >= 80 * a:
                continue
            score, _, l, r = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)]
    return set(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["Ab", "ab", "ß", "éA", "x y", "tea", "cup", "of", "\x1c"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    repeated = ["one cup of hot tea in the very early morning, and no more of it"] * 40
    return [(rng.choice(["en", "de", None]), t) for t in [*texts, *repeated, "", "   ", "tea " * 3000]] + [("en", None)]


@pytest.mark.parametrize("most_pairs", [mining.MOST_PAIRS, -1])
def test_equals_a_count_of_every_phrase(spark, rows, most_pairs):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(5)
    got = {tuple(r) for r in mining.collocations(docs, least=6, most=25, most_pairs=most_pairs).select(*COLUMNS).collect()}
    assert got == counted_phrase_by_phrase(rows, 6, 25)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert mining.collocations(docs).columns == COLUMNS
    assert mining.collocations(docs).isEmpty()
