"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the order of its nearest reference points (pivots) and listed
under the first few of them. Near-duplicates see the pivots in nearly the same order.
Pairs that share enough of their first pivots are candidates, and each is verified by
its exact cosine in the list of the smallest pivot that it shares.

Equal vectors are collapsed first. A long list is split into blocks, and each pair of
blocks is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.graph import components
from crease.llm.storage import saved
from crease.llm.vectors import comparable, matrix, unit, usable

PIVOTS, LISTED, SHARED = 128, 8, 2
#: Vectors to choose pivots from, and the largest cosine between two pivots.
SAMPLE, CLOSEST = 1024, 0.7
BLOCK = 512


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` vectors of the sample that lie apart, then random directions.

    Pivots close to each other would swap places in the order of every vector near them.
    """
    chosen: list[np.ndarray] = []
    for v in unit(sample):
        if len(chosen) < PIVOTS and (not chosen or (np.array(chosen) @ v).max() < CLOSEST):
            chosen.append(v)
    more = np.random.default_rng(sample.shape[1]).standard_normal((PIVOTS - len(chosen), sample.shape[1]))
    return np.concatenate([np.array(chosen), more / np.linalg.norm(more, axis=1, keepdims=True)])


def _permutations(pivots):
    """Adds each vector's first pivots, nearest first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = pivots.value
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            first = [[]] * len(sizes)
            for n in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == n)
                near = -(unit(matrix(batch.column("vector").take(pa.array(rows)).to_pylist())) @ points[n].T)
                for r, order in zip(rows.tolist(), np.argsort(near, axis=1, kind="stable")[:, :LISTED].tolist()):
                    first[r] = order
            yield batch.append_column("pivots", pa.array(first, pa.list_(pa.int32())))

    return run


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever a symmetric matrix of links connects."""
    left, links = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start] = False
        edge = [start]
        while edge:
            at = edge.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            links += [(at, k) for k in new.tolist()]
            edge += new.tolist()
    return links


def _verify(least: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        pivot, one, other = int(group["pivot"].iloc[0]), int(group["one"].iloc[0]), int(group["other"].iloc[0])
        ids, copies, vectors = group["id"].to_numpy(), group["copies"].to_numpy(), unit(matrix(group["vector"]))
        listed = np.zeros((len(ids), PIVOTS), np.float32)
        for k, p in enumerate(group["pivots"]):
            listed[k, p] = 1
        linked = (vectors @ vectors.T >= least) & (listed @ listed.T >= SHARED)
        if pivot:
            linked &= listed[:, :pivot] @ listed[:, :pivot].T == 0  # else an earlier list has the pair
        if one != other:
            block = group["block"].to_numpy()
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        links = spanning_links(linked)
        rows = [(ids[a], ids[b], 0) for a, b in links]
        rows += [(ids[k], None, n) for k, n in enumerate((linked @ copies).tolist()) if n]
        return pd.DataFrame(rows, columns=["a", "b", "n"]).astype({"a": "int64", "b": "Int64", "n": "int64"})

    return run


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str | None = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their cosine is ``least`` or more and, with ``label_column``, their
    labels are equal and not null. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks that one.

    Null or zero vectors, those with a null or non-finite component and those without a
    label link with nothing; nor do vectors of different sizes. Repeated rows count each.
    Other columns are ignored; an empty table gives an empty result.

    The pivots come from the first 1024 vectors of each size in hash order. At a cosine of 0.98 two
    vectors of 64 components share two of their first eight pivots but for fewer than one
    pair in 10,000.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    own = saved(usable(vectors, id_column, vector_column, label.alias("label")).where("label is not null"), "vectors")
    keys = ["label", "size", "vector"]
    distinct = saved(own.groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    pivots: dict[int, np.ndarray] = {}
    for (n,) in distinct.select("size").distinct().collect():  # one row for each size of vector
        sample = distinct.where(F.col("size") == n).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
        pivots[n] = choose_pivots(matrix(r[0] for r in sample.select("vector").collect()))
    given = vectors.sparkSession.sparkContext.broadcast(pivots)
    schema = distinct.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    listed = distinct.mapInArrow(_permutations(given), schema + ", pivots array<int>")
    listed = saved(listed, "permutations").withColumn("pivot", F.explode("pivots"))
    place = ["label", "size", "pivot"]
    sizes = saved(listed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "list-sizes")
    placed = listed.join(sizes, place).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    found = placed.groupBy(*place, "one", "other").applyInPandas(_verify(least), "a long, b long, n long")
    found = saved(found, "links")

    groups = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    known = distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = saved(known.select(*keys, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "groups")
    linked = own.join(known, keys).select(F.col("id").alias("vec_id"), "n_links", "component_id")
    alone = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), label.alias("label"))
    alone = alone.where(~comparable(F.col("vector")) | F.col("label").isNull() | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
