"""Tell the language of a text with sparse multinomial logistic regression.

The features are TF-IDF weights of hashed character n-grams. The document
frequencies come from all labelled texts; the weights are fitted on a
bounded sample with the follow-the-regularised-leader method, whose elastic
net sets most weights to zero. A temperature, fitted on a part of the sample
kept aside, then makes the scores fair probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.llm.batches import slices
from civicflow.llm.sampling import bounded_sample
from civicflow.session import limit_batches

FEATURES = 1 << 15
SLICE_ROWS = 16  # texts counted at once, each with a cell for every feature
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, features and counts of the hashed 1- to 3-grams of lower-case characters of ``texts``."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    chars = np.frombuffer("".join(f"{t}\0\0" for t in lowered).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    rows = np.repeat(np.arange(len(lowered)), [len(t) + 2 for t in lowered])
    grams, found = np.zeros(len(chars), dtype=np.uint64), []
    for n in range(3):
        grams = grams[: len(chars) - n] * np.uint64(0x9E3779B97F4A7C15) + chars[n:] + np.uint64(1)
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 15)
        found.append(rows[: len(grams)] * FEATURES + mixed.astype(np.int64))
    counts = np.bincount(np.concatenate(found), minlength=len(lowered) * FEATURES)
    cells = np.flatnonzero(counts)
    return cells // FEATURES, cells % FEATURES, counts[cells]


def tf_idf(rows: np.ndarray, features: np.ndarray, counts: np.ndarray, idf: np.ndarray, n: int) -> np.ndarray:
    """Logarithmic term frequencies times ``idf``, with length 1 for each of the ``n`` texts."""
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(np.bincount(rows, values**2, minlength=n))
    return values / np.maximum(norms, 1e-12)[rows]


def _per_slice(work: Callable[[pa.RecordBatch, tuple], pa.RecordBatch]) -> Callable:
    """Task function that applies ``work`` to small slices of a batch and the n-gram counts of their last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(batch.num_columns - 1), max_rows=SLICE_ROWS):
                part = batch.slice(start, stop - start)
                yield work(part, ngram_counts(part.column(part.num_columns - 1)))

    return run


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, total = 0, np.zeros(FEATURES, dtype=np.int64)
    for batch in batches:
        for start, stop in slices(batch.column(0), max_rows=SLICE_ROWS):
            total += np.bincount(ngram_counts(batch.column(0).slice(start, stop - start))[1], minlength=FEATURES)
            texts += stop - start
    features = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *features], pa.int32()), pa.array([texts, *total[features]], pa.int64())], names=["feature", "n"]
    )


def inverse_document_frequencies(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse frequency of each feature over all ``texts``; each task sends its sums, never its texts."""
    rows = texts.select(text).mapInArrow(_frequencies, "feature int, n bigint").groupBy("feature").agg(F.sum("n")).collect()
    found = {r[0]: r[1] for r in rows}
    n = np.array([found.get(i, 0) for i in range(FEATURES)])
    return np.log((1 + found.get(-1, 0)) / (1 + n)) + 1


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.05, l2: float = 0.01, epochs: int = 4, seed: int = 7) -> np.ndarray:
    """Multinomial logistic weights by follow-the-regularised-leader, from sparse examples (features, values)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            at, x = examples[i]
            w = weights(at)
            p = softmax(x @ w)
            p[labels[i]] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g**2) - np.sqrt(n[at])) / alpha * w
            n[at] += g**2
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which held-out ``scores`` give the smallest logistic loss."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.02, 5, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-9).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 500) -> LanguageModel:
    """Fit a model on the labelled texts.

    Document frequencies use all of them. The weights use at most
    ``per_language`` different texts of each language, so that copies do not
    crowd out others; a fifth of these is kept aside for the temperature.
    Rows without text or language are left out.
    """
    limit_batches(labelled.sparkSession)
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    idf = inverse_document_frequencies(known)
    keys = known.select("lang", F.xxhash64("text").alias("key")).distinct()
    chosen = bounded_sample(keys, "lang", "key", per_language)
    sample = (
        known.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "key"])
        .dropDuplicates(["lang", "key"]).select("lang", "key", "text")
    )

    def features(part: pa.RecordBatch, grams: tuple) -> pa.RecordBatch:
        rows, ids, counts = grams
        ends = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32))
        return pa.RecordBatch.from_arrays([
            part.column(0), part.column(1), pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))),
            pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
        ], names=["lang", "key", "ids", "counts"])

    table = sample.mapInArrow(_per_slice(features), "lang string, key bigint, ids array<int>, counts array<int>").toArrow()
    table = table.sort_by([("key", "ascending"), ("lang", "ascending")])
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], idf, np.empty((FEATURES, 0)), 1.0)
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()], dtype=int)
    examples = []
    for ids, counts in zip(table["ids"], table["counts"]):
        ids, counts = ids.values.to_numpy(), counts.values.to_numpy()
        examples.append((ids, tf_idf(np.zeros(len(ids), dtype=int), ids, counts, idf, 1)))
    aside = np.arange(len(examples)) % 5 == 4
    weights = fit_ftrl([x for x, a in zip(examples, aside) if not a], labels[~aside], len(languages))
    held_out = np.array([x @ weights[ids] for (ids, x), a in zip(examples, aside) if a]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(held_out, labels[aside]))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    Texts that are null or have no letter get ``und`` and 0, and so does every
    text when the model knows no language. Columns of ``docs`` that have one of
    these two names are replaced.
    """
    limit_batches(docs.sparkSession)
    languages, idf, weights, temperature = model
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if not languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(texts: pa.Array) -> pa.Array:
        names, chances = [], []
        for start, stop in slices(texts, max_rows=SLICE_ROWS):
            part = texts.slice(start, stop - start)
            at, ids, counts = ngram_counts(part)
            values = tf_idf(at, ids, counts, idf, len(part))
            scores = np.stack([np.bincount(at, values * weights[ids, c], minlength=len(part)) for c in range(len(languages))], axis=1)
            p = softmax(scores / temperature)
            known = part.is_valid().to_numpy(zero_copy_only=False)
            names += [languages[b] if k else UNKNOWN for b, k in zip(p.argmax(axis=1), known)]
            chances.append(np.where(known, p.max(axis=1), 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*chances, []]))], names=["lang_pred", "score"])

    # Only texts go to Python. Nondeterministic, so that a filter by the result doesn't compute it again.
    predicted = F.arrow_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()
    found = docs.select(F.struct(*kept).alias("row"), predicted(F.when(F.col(text).rlike(r"\p{L}"), F.col(text))).alias("found"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], "found.lang_pred", "found.score")


def added_schema(docs: DataFrame, fields: str) -> StructType:
    """The schema of ``docs`` followed by ``fields``."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(fields).fields])
