"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors is quantised on its own. A pair of centroids, one
for each half, names a cell, so few centroids make many cells. A query goes
through the cells by the sum of its distances to their two centroids, taken
from a heap, until the cells hold a set share of all vectors, and enough to
fill its ranks. Their vectors are then ranked by the true distance. Equal vectors are indexed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.sampling import bounded_sample
from civicflow.llm.storage import stored

BLOCK = 4096


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def k_means(points: np.ndarray, k: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    centroids = points[np.random.default_rng(seed).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Cells in order of ``first[i] + second[j]``, until they hold ``enough`` vectors; empty cells are left out.

    The heap holds the next cell of each row that was entered, never the whole grid.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(second) + columns[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return found


def _rank_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` nearest entries of one block of a cell for each query of one block of those that visit the cell."""

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"query": np.empty(0, dtype=int), "ids": np.empty(0, dtype=object), "score": np.empty(0)})
        found = [nothing]
        if len(queries) and len(entries):
            vectors, ids = np.stack(entries["vector"]).astype(float), entries["entry"].to_numpy()
            for query, vector in zip(queries["query"], queries["vector"]):
                distances = np.sqrt(((vectors - np.asarray(vector, dtype=float)) ** 2).sum(axis=1))
                best = np.lexsort((ids, distances))[:k]
                found.append(pd.DataFrame({"query": query, "ids": entries["ids"].iloc[best], "score": distances[best]}))
        return pd.concat(found[1:] or found)

    return rank


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
                       centroids: int = 16, share: float = 0.7, sample: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each row that ``is_query`` picks.

    ``score`` is the Euclidean distance in double precision; of equally near
    rows the smaller id comes first. Rows without an id, and vectors that
    are null, zero, of another length than most or with null or non-finite
    components take no part. ``share`` is the part of all vectors that a query is compared with: the
    closer to 1, the higher the recall. A query gets fewer than ``k`` rows only if there are no more. The centroids are fitted on at most
    ``sample`` vectors. Of rows that repeat a vector, only those with the
    smallest ids can be among the ``k``, so no more are kept.
    """
    rows = vectors.where(usable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size = lengths[0]["n"] if lengths else 0
    rows = rows.where(F.size("vector") == size)
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.min("id").alias("entry"), F.sort_array(F.collect_list("id")).alias("ids")),
        "distinct-vectors",
    )
    points = np.array([r[0] for r in bounded_sample(distinct.withColumn("g", F.lit(0)), "g", "entry", sample).select("vector").collect()])
    if not len(points):
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(vec_id), F.lit(0.0).alias("score")).limit(0)
    half = size // 2
    books = [k_means(points[:, :half], centroids), k_means(points[:, half:], centroids)]

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        x = np.stack(v)
        a, b = (squared_distances(part, book).argmin(axis=1) for part, book in zip((x[:, :half], x[:, half:]), books))
        return pd.Series(a * len(books[1]) + b)

    index = stored(distinct.withColumn("cell", cell_of("vector")), "vector-cells")
    sizes = np.zeros(len(books[0]) * len(books[1]), dtype=int)
    for r in index.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    enough = max(share * sizes.sum(), k + 1)

    @F.pandas_udf("array<int>")
    def visited(v: pd.Series) -> pd.Series:
        x = np.stack(v)
        a, b = squared_distances(x[:, :half], books[0]), squared_distances(x[:, half:], books[1])
        return pd.Series([cells_by_distance(p, q, sizes, enough) for p, q in zip(a, b)])

    blocks = F.get(F.lit((sizes // BLOCK + 1).tolist()), F.col("cell"))
    asking = stored(
        rows.where("asks").select("id", "vector").join(distinct.select("vector", "entry"), "vector").select("id", "entry"), "vector-queries"
    )
    # Both sides are split, so that a group stays small however many queries visit a cell.
    parts = asking.select("entry").distinct().count() // BLOCK + 1
    queries = (
        distinct.join(asking.select("entry").distinct(), "entry").select(F.col("entry").alias("query"), "vector")
        .select("*", F.explode(visited("vector")).alias("cell"))
        .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
        .withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))
    )
    entries = index.withColumn("block", F.pmod(F.xxhash64("entry"), blocks).cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    near = (
        queries.groupBy("cell", "block", "part").cogroup(entries.groupBy("cell", "block", "part"))
        .applyInPandas(_rank_block(k + 1), f"query {id_type}, ids array<{id_type}>, score double")
        .select("query", "score", F.explode("ids").alias("id"))
    )
    best = Window.partitionBy("query").orderBy("score", "id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    found = asking.select(F.col("id").alias("query_id"), F.col("entry").alias("query")).join(near, "query").where("id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(vec_id), "score")
    )
