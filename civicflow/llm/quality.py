"""Score texts for quality with a sparse ensemble of readable rules.

Small decision trees are grown over statistics of the text. Every path in
them is a rule, such as "few different words and many symbols". A logistic
model with a lasso penalty keeps only the rules that help, and these are
compiled into one Spark column expression, so scoring runs no Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[tuple[str, bool, float], ...]  # statistic, whether it is above the limit, limit


class QualityModel(NamedTuple):
    rules: list[Rule]
    weights: list[float]
    bias: float


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, most of them shares of its characters, words or lines."""
    body = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(body), F.lit(1))
    words = F.split(F.translate(body, "\n\t", "  "), " ")
    lines = F.split(body, "\n")
    return {
        "length": F.length(body).cast("double"),
        "upper": F.regexp_count(body, F.lit(r"\p{Lu}")) / length,
        "digits": F.regexp_count(body, F.lit("[0-9]")) / length,
        "symbols": F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s.,;:'’()-]")) / length,
        "stops": F.regexp_count(body, F.lit("[.]")) / length,
        "word_length": length / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def _gain(y: np.ndarray) -> np.ndarray:
    """Fall of the Gini impurity for a split after each position of the sorted labels ``y``."""
    n, left = len(y), np.arange(1, len(y))
    ones, total = np.cumsum(y)[:-1], y.sum()
    p, q = ones / left, (total - ones) / (n - left)
    return total / n * (1 - total / n) - (left * p * (1 - p) + (n - left) * q * (1 - q)) / n


def tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], rng: np.random.Generator, depth: int = 3,
               path: Rule = (), least: int = 10) -> list[Rule]:
    """Grow a tree on a random half of the statistics at each node, and return the path to every node below the root."""
    found = [path] if path else []
    if depth == 0 or len(y) < 2 * least or y.min() == y.max():
        return found
    best = (1e-6, -1, 0.0)
    for j in rng.permutation(len(names))[: (len(names) + 1) // 2]:
        order = np.argsort(x[:, j], kind="stable")
        values = x[order, j]
        gains = np.where(np.diff(values) > 0, _gain(y[order]), 0)
        gains[: least - 1] = gains[len(gains) - least + 1 :] = 0
        k = int(gains.argmax())
        if gains[k] > best[0]:
            best = (gains[k], int(j), float((values[k] + values[k + 1]) / 2))
    _, j, limit = best
    if j < 0:
        return found
    above = x[:, j] > limit
    for side in (False, True):
        rows = above == side
        found += tree_rules(x[rows], y[rows], names, rng, depth - 1, (*path, (names[j], side, limit)), least)
    return found


def fires(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    return np.all([(x[:, names.index(name)] > limit) == above for name, above, limit in rule], axis=0)


def fit_lasso(x: np.ndarray, y: np.ndarray, penalty: float = 2e-3, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps."""
    w = previous = np.zeros(x.shape[1] + 1)
    full = np.column_stack([x, np.ones(len(x))]).astype(float)
    step = 4 / (np.linalg.norm(full, 2) ** 2 / len(x) + 1e-12)
    for i in range(steps):
        ahead = w + i / (i + 3) * (w - previous)
        p = 1 / (1 + np.exp(-np.clip(full @ ahead, -30, 30)))
        moved = ahead - step * full.T @ (p - y) / len(y)
        previous = w
        w = np.append(np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0), moved[-1])
    return w[:-1], float(w[-1])


def train_quality_model(sample: DataFrame, text: str = "text", label: str = "quality", trees: int = 30) -> QualityModel:
    """Fit a model on a bounded ``sample`` of texts labelled 1 (good) or 0.

    Only their statistics leave the tasks. Unlabelled rows are left out. With
    no labelled row, every text scores 0.5.
    """
    statistics = text_statistics(F.col(text))
    names = list(statistics)
    rows = sample.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("_y"), *[c.alias(n) for n, c in statistics.items()]
    ).toPandas().sort_values(["_y", *names])
    x, y = rows[names].to_numpy(float), rows["_y"].to_numpy(float)
    if not len(y):
        return QualityModel([], [], 0.0)
    rng = np.random.default_rng(11)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        drawn = rng.integers(0, len(y), len(y))
        rules |= dict.fromkeys(tree_rules(x[drawn], y[drawn], names, rng))
    kept = list(rules)
    weights, bias = fit_lasso(np.column_stack([fires(r, x, names) for r in kept]) if kept else np.empty((len(y), 0)), y)
    used = [(r, float(w)) for r, w in zip(kept, weights) if w]
    return QualityModel([r for r, _ in used], [w for _, w in used], bias)


def quality_score(model: QualityModel) -> Column:
    """Column expression of the model over columns named like the statistics."""
    total = F.lit(model.bias)
    for rule, weight in zip(model.rules, model.weights):
        holds = F.lit(True)
        for name, above, limit in rule:
            holds &= F.col(name) > limit if above else F.col(name) <= limit
        total += F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good.

    Null texts count as empty, and empty texts are scored like others. A
    column of ``docs`` that is named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "score"]
    used = {"length", *(name for rule in model.rules for name, _, _ in rule)}
    statistics = F.struct(*[c.alias(n) for n, c in text_statistics(F.col(text)).items() if n in used])
    measured = docs.select(F.struct(*kept).alias("row"), statistics.alias("statistics"))
    # The generator keeps the statistics in a projection of their own, so that a filter by the score doesn't repeat them.
    whole = measured.select("row", F.inline(F.array("statistics")))
    return whole.select(*[F.col("row").getField(c).alias(c) for c in kept], quality_score(model).alias("score"))
