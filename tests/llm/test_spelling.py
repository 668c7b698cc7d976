"""Spelling variants against a comparison of all pairs of words."""

import random
from itertools import combinations

from civicflow.llm.spelling import one_edit_pairs, spelling_variants


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_composition_reads_each_pair_once():
    rng = random.Random(3)
    for _ in range(100):
        words = list({"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(30)})
        got = [tuple(sorted(pair)) for pair in one_edit_pairs(words)]
        assert sorted(got) == sorted(p for p in combinations(sorted(words), 2) if one_edit_apart(*p))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choices("aab", k=rng.randint(5, 9))): rng.choice([1, 4, 5, 5, 26, 130, 700]) for _ in range(250)}
    rows = [(word, 0, "x") for word, n in counts.items() for _ in range(n)] + [(None, 0, "x")] * 9
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit_apart(w, v)] for w in kept}
    form = {}
    for word, n in kept.items():
        best = min(near[word], key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 5 * n:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling_variants(spark.createDataFrame(rows, "word string, n int, root string"))
    assert {tuple(r) for r in got.collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()
    }
    assert any(root(w) != f for w, f in form.items())


def test_no_words_and_very_long_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
    long = "a" * 3000
    got = spelling_variants(spark.createDataFrame([(long,)] * 5 + [(long + "b",)] * 25, "word string"))
    assert {(len(r.word), r.form == long + "b", r.n_near) for r in got.collect()} == {(3000, True, 1), (3001, False, 1)}
