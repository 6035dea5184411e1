"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by a few Gaussian projections, each cut into wide cells; the cells
together name a bucket. A neighbour's projections scatter normally around the query's, so
the chance that it lies in a bucket is a product of normal probabilities. A query visits
buckets from the likeliest down, until they hold a neighbour with the wanted chance. Only
rows in visited buckets are scored; those of all tables merge and rank by exact cosine.

How far neighbours lie is judged query by query: the k-th best cosine in a sample is never
above the k-th best of all rows. A query amid near copies so visits a few buckets, one with
only distant neighbours very many.

Buckets that share their first cells form a shelf. Shelves are cut into slices of bounded
size, so neither a frequent bucket nor a group of copies fills a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, erf, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import saved
from crease.llm.vectors import exact_cosines, matrix, unit, usable

#: Queries, and rows of one slice, that one task compares at a time.
BLOCK = 4096
TABLES = 2
#: Rows that a bucket holds on average; from ``MOST_LINES`` projections on, buckets grow instead.
ROWS_IN_A_BUCKET, MOST_LINES = 48, 14
#: Chance of finding a query's farthest wanted neighbour in one table.
CHANCE = 0.76
#: Rows by which the distance of neighbours is judged, and the range of cosines it may give.
SAMPLE, NEARNESS = 2048, (0.05, 0.999)

_POINTS = np.linspace(-9, 9, 20_001)
_NORMAL = np.array([0.5 * (1 + erf(z / 2**0.5)) for z in _POINTS])


class HashTable:
    """One table's projections for vectors of ``size`` components.

    Unit vectors are scaled so that a projection has a standard deviation of one. Cells are
    so wide that two of them, on either side of a random border, cover the whole line.
    """

    def __init__(self, size: int, number: int, lines: int) -> None:
        rng = np.random.default_rng([size, number])
        self.lines = np.linalg.qr(rng.standard_normal((size, min(size, lines))))[0] * np.sqrt(size)
        self.border = rng.uniform(-0.25, 0.25, self.lines.shape[1])
        self.upper = (np.arange(2 ** len(self.border))[:, None] >> np.arange(len(self.border)) & 1).astype(bool)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each unit vector: bit ``k`` tells the cell on line ``k``."""
        return (vectors @ self.lines >= self.border) @ (1 << np.arange(len(self.border)))

    def probes(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Buckets to visit for neighbours at ``cosine``, likeliest first, up to the wanted chance."""
        away = (cosine * (query @ self.lines) - self.border) / np.sqrt(1 - cosine**2)
        above = np.interp(away, _POINTS, _NORMAL)
        chance = np.where(self.upper, above, 1 - above).prod(axis=1)
        order = np.argsort(-chance, kind="stable")
        return order[: int(np.searchsorted(np.cumsum(chance[order]), CHANCE)) + 1]


def _by_size(frame: pd.DataFrame, lines: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, list[HashTable]]]:
    for size, part in frame.groupby("size"):
        yield part, unit(matrix(part["vector"])), [HashTable(size, t, lines) for t in range(TABLES)]


def _with_buckets(lines: int):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, vectors, tables in _by_size(frame, lines):
                yield part.assign(buckets=list(np.stack([t.buckets(vectors) for t in tables], axis=1)))

    return run


def _with_probes(lines: int, shelf: int, best: int, sample):
    """One row per query, table and shelf, with the buckets to visit there."""

    def nearness(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        known, points = sample.value.get(vectors.shape[1], ((), ()))
        if len(known) <= best:
            return np.full(len(ids), NEARNESS[0])
        scores = np.where(ids[:, None] == known, -1.0, vectors @ points.T)
        return np.clip(np.partition(scores, -best, axis=1)[:, -best], *NEARNESS)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, vectors, tables in _by_size(frame, lines):
                near = nearness(part["id"].to_numpy(), vectors)
                for row, query, cosine in zip(part.itertuples(), vectors, near):
                    found = []
                    for number, table in enumerate(tables):
                        visited = np.sort(table.probes(query, cosine))
                        shelves = visited % shelf
                        found += [(row.id, row.vector, row.size, number, s, visited[shelves == s]) for s in np.unique(shelves)]
                    yield pd.DataFrame(found, columns=["id", "vector", "size", "table", "shelf", "visited"])

    return run


def _search(best: int):
    """The best rows of one slice for each query, among those in buckets that it visits."""

    def run(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            rows = rows.sort_values("bucket")
            ids, vectors = rows["id"].to_numpy(), unit(matrix(rows["vector"]))
            asked, questions = queries["id"].to_numpy(), unit(matrix(queries["vector"]))
            buckets, starts = np.unique(rows["bucket"].to_numpy(), return_index=True)
            visited = np.concatenate(queries["visited"].to_list())
            order = np.argsort(visited, kind="stable")
            visitors = np.repeat(np.arange(len(asked)), queries["visited"].map(len))[order]
            first, last = (np.searchsorted(visited[order], buckets, side) for side in ("left", "right"))
            scores = np.full((len(asked), len(ids)), -2.0)
            for start, end, a, b in zip(starts, [*starts[1:], len(ids)], first, last):
                scores[visitors[a:b], start:end] = questions[visitors[a:b]] @ vectors[start:end].T
            scores[asked[:, None] == ids] = -2.0
            for q in range(len(asked)):
                top = np.partition(scores[q], -best)[-best] if len(ids) > best else -2.0
                near = np.flatnonzero(scores[q] >= max(top - 1e-9, -1.5))
                exact = exact_cosines(vectors[near], questions[q])
                order = np.lexsort((ids[near], -exact))[:best]
                found["query_id"] += [asked[q]] * len(order)
                found["vec_id"] += ids[near][order].tolist()
                found["score"] += exact[order].tolist()
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest(vectors: DataFrame, is_query: Column, best: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``best`` nearest found rows of every query row by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Equal cosines rank by the smaller id. Null or zero vectors, those with a null or
    non-finite component and rows without an id take no part. Vectors of different sizes
    are not compared. Repeated ids count as one row, so none is its own neighbour. Other
    columns are ignored; an empty table gives an empty result.

    The driver holds ``SAMPLE`` vectors, the first in hash order, to judge how far neighbours lie.
    """
    plain = usable(vectors, id_column, vector_column, is_query.alias("asked"))
    count = max(1, vectors.count())
    lines = min(MOST_LINES, max(1, round(log2(count / ROWS_IN_A_BUCKET)) if count > ROWS_IN_A_BUCKET else 1))
    shelf = 2 ** min(lines, ceil(log2(max(1, count / BLOCK))))
    row = "id long, vector array<double>, size int"
    own = saved(plain.mapInPandas(_with_buckets(lines), f"{row}, asked boolean, buckets array<int>"), "vectors")

    known: dict[int, list] = {}
    for r in own.select("id", "vector", "size").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect():
        known.setdefault(r["size"], []).append((r["id"], r["vector"]))
    points = {size: (np.array([i for i, _ in rows]), unit(matrix(v for _, v in rows))) for size, rows in known.items()}
    sample = vectors.sparkSession.sparkContext.broadcast(points)

    rounds = max(1, ceil(own.where("asked").count() / BLOCK))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    place = ["size", "table", "shelf"]
    placed = own.select("id", "vector", "size", F.posexplode("buckets").alias("table", "bucket")).withColumn("shelf", F.col("bucket") % shelf)
    slices = saved(placed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices")), "shelves")
    right = placed.join(slices, place).select("id", "vector", *place, "bucket", deal(F.col("slices"), "v").alias("slice"), each(F.lit(rounds)).alias("round"))
    asked = own.where("asked").select("id", "vector", "size").mapInPandas(_with_probes(lines, shelf, best, sample), f"{row}, table int, shelf int, visited array<int>")
    left = asked.join(slices.withColumnRenamed("slices", "parts"), place)
    left = left.select("id", "vector", *place, "visited", each(F.col("parts")).alias("slice"), deal(F.lit(rounds), "q").alias("round"))
    keys = [*place, "slice", "round"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search(best), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
