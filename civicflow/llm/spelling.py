"""Group spelling variants: words that differ by one letter from a much commoner word.

The vocabulary is an acceptor: an automaton that reads exactly its words.
Composed with a transducer that makes one edit, and with the acceptor again,
it reads exactly the pairs of words that are one edit apart.

The composition is cut by where it starts. Two words one edit apart agree in
their first or in their last half, so every word joins one partition for each
half, which starts in the state that this half leads to. A task then builds
the minimised acceptor of the other halves only and walks the composition
from there. Words of neighbouring lengths meet in the shorter one's partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

Acceptor = tuple[list[dict[str, int]], list[bool]]


def acceptor(words: list[str]) -> Acceptor:
    """Minimised automaton of the distinct ``words``: each state's transitions, and whether a word ends there.

    State 0 is the start. Words are added in order, and once no later word can
    change a state, it is merged with an equal one (Daciuk et al., 2000).
    """
    steps: list[dict[str, int]] = [{}]
    ends = [False]
    known: dict[tuple, int] = {}
    path: list[tuple[int, str, int]] = []

    def settle(depth: int) -> None:
        while len(path) > depth:
            parent, letter, state = path.pop()
            same = known.setdefault((ends[state], *steps[state].items()), state)
            steps[parent][letter] = same

    before = ""
    for word in sorted(words):
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        settle(shared)
        state = path[-1][2] if path else 0
        for letter in word[shared:]:
            steps.append({})
            ends.append(False)
            steps[state][letter] = len(steps) - 1
            path.append((state, letter, len(steps) - 1))
            state = len(steps) - 1
        ends[state] = True
        before = word
    settle(0)
    return steps, ends


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each pair of the distinct ``words`` that are one edit apart, once; the longer word comes first.

    The walk has one state of the acceptor for each side. Before the edit both
    are the same. The edit is made where the words first differ, so a pair
    with a repeated letter is found in one way only.
    """
    steps, ends = acceptor(words)
    shared = [(0, "")]
    while shared:
        state, start = shared.pop()
        out = sorted(steps[state].items())
        shared += [(after, start + letter) for letter, after in out]
        edited = [(a, b, start + x, start + y) for i, (x, a) in enumerate(out) for y, b in out[i + 1 :]]
        for letter, after in out:
            if ends[after] and ends[state]:
                yield start + letter, start
            edited += [
                (steps[after][other], b, start + letter + other, start + other)
                for other, b in out if other != letter and other in steps[after]
            ]
        while edited:
            a, b, left, right = edited.pop()
            if ends[a] and ends[b]:
                yield left, right
            edited += [(after, steps[b][x], left + x, right + x) for x, after in steps[a].items() if x in steps[b]]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a partition: how many near words it has there, and the commonest of them."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple] = []
    for (length, at_start, kept), group in groupby(rows(), key=lambda row: row[:3]):
        members = {word: n for *_, word, n in group}
        if len(members) < 2:
            continue
        cut = len(kept)
        rests = {(word[cut:] if at_start else word[: len(word) - cut]): word for word in members}
        near: dict[str, tuple[int, int, str]] = {}
        for x, y in one_edit_pairs(list(rests)):
            # Two words of the greater length meet in their own partition; an edit behind the first half counts there.
            if len(y) + cut > length or (not at_start and len(x) > len(y) and x.startswith(y)):
                continue
            for word, other in ((rests[x], rests[y]), (rests[y], rests[x])):
                count, n, best = near.get(word, (0, -1, ""))
                n, best = min((-n, best), (-members[other], other))
                near[word] = count + 1, -n, best
        found += [(word, *rest) for word, rest in near.items()]
        if len(found) >= 10_000:
            yield _as_batch(found)
            found = []
    if found:
        yield _as_batch(found)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["word", "n_near", "near_n", "near"])


def letter_runs(text: Column, least: int) -> Column:
    """Runs of at least ``least`` Latin letters in ``text``; null texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 6, least_n: int = 5, factor: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word of ``words``, which has a row for each occurrence.

    Words of fewer than ``least_letters`` code points or ``least_n`` rows are
    left out, null words too. Two words are near if one inserted, deleted or
    replaced code point makes them equal; ``n_near`` counts them. ``form`` is
    the near word with most rows, the first in code-point order among equals,
    if it has at least ``factor`` times as many rows as the word; else null.
    ``root`` follows the forms to the last one. Other columns are ignored.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2, so that a form is commoner than its variants")
    counted = stored(
        words.where(F.length(word) >= least_letters).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_n), "spelling-words",
    )
    size = F.length("word")
    halves = counted.withColumn("length", F.explode(F.array(size, size - 1))).withColumn(
        "at_start", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    half = F.floor(F.col("length") / 2).cast("int")
    kept = F.when(F.col("at_start"), F.substring("word", F.lit(1), half)).otherwise(F.right("word", F.col("length") - half))
    near = (
        halves.select("length", "at_start", kept.alias("kept"), "word", "n")
        .repartition("length", "at_start", "kept").sortWithinPartitions("length", "at_start", "kept")
        .mapInArrow(_near_words, "word string, n_near bigint, near_n bigint, near string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    )
    near_n = -F.col("best.order")
    form = F.when(near_n >= factor * F.col("n"), F.col("best.near"))
    grouped = stored(
        counted.join(near, "word", "left").select(
            "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(form.isNotNull(), near_n).alias("form_n"),
        ), "spelling-forms",
    )
    return grouped.join(_roots(grouped), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of all words with a form. Each round doubles how far a word has followed its forms."""
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(
            links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
