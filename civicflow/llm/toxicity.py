"""Score texts for toxicity from confirmed toxic examples and unlabelled text.

Clean examples are rarely confirmed, and unlabelled text holds toxic texts
too. The classifier is therefore fitted with the non-negative risk estimator
for positive and unlabelled data: the risk on clean texts is the risk of
taking unlabelled texts for clean, less the share of it that toxic texts
cause, and it is never let below zero. That share follows from the class
prior, which is how common toxic texts are.

The features are words and beginnings of words, which also match inflected
forms. Only those found much more often in toxic examples than in clean
texts are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.batches import slices, word_hashes
from civicflow.llm.language_id import added_schema
from civicflow.llm.storage import stored

PREFIXES = (3, 4, 5, 6)


class ToxicityModel(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the words and beginnings of words of ``texts``; they may repeat."""
    hashes, at = word_hashes(texts, PREFIXES)
    # The kind of feature is part of its hash, so that "class" and "class..." differ.
    kinds = np.arange(len(hashes), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return np.tile(np.repeat(np.arange(len(texts)), np.diff(at)), len(hashes)), (hashes ^ kinds).ravel()


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            found = np.unique(text_features(batch.column(1).slice(i, 1))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, 1), pa.array([found.view(np.int64)], pa.list_(pa.int64()))], names=["toxic", "features"]
            )


def pick_features(texts: DataFrame, toxic: int, unlabelled: int, prior: float, most: int = 4000, least_texts: int = 8,
                  ratio: float = 20.0) -> np.ndarray:
    """Features that enough toxic texts share and that are ``ratio`` times as common there as in clean texts.

    ``texts`` has the ``features`` of each text and whether it is ``toxic``; the
    next two arguments say how many there are of each kind. Spark counts the
    features, and only those picked reach the caller.

    How often clean texts have a feature is its count in unlabelled texts, less
    what the toxic ones among these account for and one standard deviation of
    that. Enough are ``least_texts``, or a fifth of the toxic texts if that is
    less, but never under three.
    """
    rate = F.col("in_toxic") / F.lit(float(max(toxic, 1)))
    from_toxic = rate * F.lit(prior * unlabelled)
    in_clean = F.greatest(F.col("elsewhere") - from_toxic - F.sqrt(from_toxic), F.lit(0.0))
    picked = (
        texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("elsewhere"))
        .where(F.col("in_toxic") >= min(least_texts, max(3, toxic / 5)))
        .where(rate * F.lit((1 - prior) * unlabelled) > ratio * (in_clean + 1))
        .orderBy(F.desc("in_toxic"), "feature").limit(most)
    )
    return np.sort(np.array([r.feature for r in picked.select("feature").collect()], dtype=np.int64))


def _places_of(features: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text, where its features stand among the sorted ``features``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(features, row.values.to_numpy())) for row in batch.column(1)]
            places = pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), places], names=["toxic", "places"])

    return find


def _matrix(texts: list[np.ndarray], features: int) -> np.ndarray:
    out = np.zeros((len(texts), features), dtype=np.float32)
    for i, places in enumerate(texts):
        out[i, places] = 1
    return out


def fit_positive_unlabelled(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier that minimise the non-negative risk, by gradient steps with momentum."""

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    w, b = np.zeros(toxic.shape[1]), -1.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        p, u = sigmoid(toxic @ w + b), sigmoid(unlabelled @ w + b)
        clean_risk = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
        on_toxic, on_unlabelled = -prior * (1 - p) / len(p), np.zeros(len(u))
        if clean_risk >= 0:
            on_toxic, on_unlabelled = on_toxic - prior * p / len(p), u / len(u)
        g = np.append(toxic.T @ on_toxic + unlabelled.T @ on_unlabelled + l2 * w, on_toxic.sum() + on_unlabelled.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def train_toxicity_model(toxic: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> ToxicityModel:
    """Fit a model on two bounded samples; the caller sets their sizes.

    ``prior`` is the share of toxic texts among the unlabelled ones. Null
    texts are left out and copies count once. Without toxic examples the
    model finds nothing toxic.
    """
    both = toxic.select(F.lit(1).alias("toxic"), F.col(text).alias("text")).unionByName(
        unlabelled.select(F.lit(0).alias("toxic"), F.col(text).alias("text"))
    )
    texts = stored(both.dropna().distinct().mapInArrow(_distinct_features, "toxic int, features array<bigint>"), "text-features")
    counts = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    features = pick_features(texts, counts.get(1, 0), counts.get(0, 0), prior)
    if len(counts) < 2 or not len(features):
        return ToxicityModel(features[:0], np.empty(0), -10.0)
    rows = texts.mapInArrow(_places_of(features), "toxic int, places array<int>").toArrow()
    known = sorted(zip(rows["toxic"].to_pylist(), rows["places"].to_pylist()))
    positive, others = ([places for toxic, places in known if toxic == kind] for kind in (1, 0))
    fitted = fit_positive_unlabelled(_matrix(positive, len(features)), _matrix(others, len(features)), prior)
    return ToxicityModel(features, *fitted)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    Null and empty texts get the score of a text without any toxic feature. A
    column of ``docs`` that is named ``score`` is replaced; the text is returned as it was.
    """
    features, weights, bias = model
    table_bits = 18
    # Most features are ruled out by a table of a few bits of their hash before the exact search.
    maybe = np.zeros(1 << table_bits, dtype=bool)
    maybe[features & ((1 << table_bits) - 1)] = True
    kept = docs.select(*[c for c in docs.columns if c.lower() != "score"])
    column = kept.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(column)):
                part = batch.slice(start, stop - start)
                rows, found = text_features(part.column(column))
                found = found.view(np.int64)
                hits = np.flatnonzero(maybe[found & ((1 << table_bits) - 1)])
                at = np.minimum(np.searchsorted(features, found[hits]), max(len(features) - 1, 0))
                real = features[at] == found[hits] if len(features) else np.zeros(0, dtype=bool)
                cells = np.unique(rows[hits][real] * np.int64(max(len(features), 1)) + at[real])
                total = np.full(part.num_rows, bias)
                if len(cells):
                    total += np.bincount(cells // len(features), weights[cells % len(features)], minlength=part.num_rows)
                p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p)], names=[*part.schema.names, "score"])

    return kept.mapInArrow(score, added_schema(kept, "score double"))
