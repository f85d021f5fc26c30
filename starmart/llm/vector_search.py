"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments. From a segment's mean and the length of what remains without the mean
follows the most that two segments can contribute to an inner product. The sum over segments bounds
the score, and so the distance, of a pair. Each task compares its vectors with all queries of a block,
first with few long segments, then with more short ones, and computes exact scores only for the pairs
that could still enter a query's best k. Bounds are exact, so nothing is lost.

Queries are handled in blocks of fixed size, so that neither the driver nor a task ever holds more
than one block; each block scans the vectors once, without shuffling them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

QUERY_BLOCK = 4096
CHUNK = 1024  # vectors compared at a time
SEGMENTS = (4, 16)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``parts``, the components as floor(scale * x).

    Leaves out vectors that are null or hold a null, NaN or infinite component.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", parts.alias("parts"))


def _matrix(parts: list, width: int) -> np.ndarray:
    out = np.zeros((len(parts), width))
    for row, values in zip(out, parts):
        n = min(width, len(values))
        row[:n] = values[:n]
    return out


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """For each row, mean times root of length and remaining length of each segment, side by side.

    The product of two such rows is never below the inner product of the vectors.
    """
    edges = np.linspace(0, matrix.shape[1], min(segments, max(1, matrix.shape[1])) + 1).astype(int)
    means, rests = [], []
    for a, b in zip(edges[:-1], edges[1:]):
        part = matrix[:, a:b]
        mean = part.sum(axis=1) / max(1, b - a)
        means.append(mean * np.sqrt(b - a))
        rests.append(np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1)))
    return np.stack(means + rests, axis=1)


class BestScores:
    """The best k candidates of each query of a block, as far as the vectors seen by one task go."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.levels = [(n, segment_statistics(matrix, n)) for n in SEGMENTS if n < matrix.shape[1]]
        self.least = np.full(len(ids), -np.inf)  # what a candidate must reach
        self.rows = (np.empty(0, int), np.empty(0), np.empty(0, "int64"))  # query, score, vector

    def add(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        possible = self.ids[:, None] != ids[None, :]
        if np.isfinite(self.least).any():
            for n, statistics in self.levels:
                bound = statistics @ segment_statistics(matrix, n).T
                possible &= bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= self.least[:, None]
        query, vector = np.nonzero(possible)
        if len(query) * 8 > possible.size:
            score = (self.matrix @ matrix.T)[query, vector]
        else:
            score = np.einsum("ij,ij->i", self.matrix[query], matrix[vector])
        better = score >= self.least[query]
        rows = (query[better], score[better], ids[vector[better]])
        query, score, vector = (np.concatenate(x) for x in zip(self.rows, rows))
        order = np.lexsort((vector, -score, query))
        query, score, vector = query[order], score[order], vector[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = score[place == self.k - 1]
        self.rows = tuple(x[place < self.k] for x in (query, score, vector))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest scores: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. Components
    become floor(scale * x) and the score is the integer inner product; a shorter vector counts as
    filled up with zeros. Ties go to the smaller ``vec_id``. Null vectors and those with null or
    non-finite components take no part. With fewer than ``k`` candidates all are returned; an empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    clean = stored(whole_vectors(vectors, scale), "vector_search_vectors")
    number, width = clean.where(is_query).count(), clean.agg(F.max(F.size("parts"))).first()[0] or 1
    blocks = max(1, -(-number // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        chosen = clean.where(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).collect()
        ids = np.array([r["vec_id"] for r in chosen], "int64")
        queries = spark.sparkContext.broadcast((ids, _matrix([r["parts"] for r in chosen], width)))

        def search(batches: Iterator[pd.DataFrame], queries=queries) -> Iterator[pd.DataFrame]:
            best = BestScores(*queries.value, k)
            for batch in batches:
                for at in range(0, len(batch), CHUNK):
                    rows = batch.iloc[at : at + CHUNK]
                    best.add(rows["vec_id"].to_numpy("int64"), _matrix(list(rows["parts"]), width))
            query, score, vector = best.rows
            yield pd.DataFrame({"query_id": best.ids[query], "vec_id": vector, "score": score.astype("int64")})

        part = stored(clean.mapInPandas(search, "query_id long, vec_id long, score long"), "vector_search_best")
        queries.unpersist()
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
