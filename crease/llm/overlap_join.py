"""Groups of documents whose word-shingle sets overlap, by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage. The join is exact, up to 64-bit hash collisions:

1. Equal sets become one set, so copies cost nothing later on.
2. A set whose link needs ``T`` shared shingles can miss ``n - T`` at most. Sets
   with more shingles than that which no other set holds drop out. A quarter of
   the hash range is enough to see this for almost all of them.
3. Of two linked sets, the ``n - T + 1`` rarest shingles have one in common, in any
   fixed order. Each of those points its set at the first set of the shingle's
   list; the components of these pointers hold every possible link.
4. In each such group an inverted index is searched: the shortest lists are
   heap-merged, the longest are only probed by binary search for documents that
   can still reach ``T`` (DivideSkip).

Groups over ``BLOCK`` sets are split. Each block also holds a few sets of the whole
group, which tie its blocks together; sets that remain apart from the group's main
part are then searched against every block.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.graph import Forest, components
from crease.llm.storage import saved
from crease.llm.words import mix, windows, word_slices

BLOCK = 256
TIES = 8
#: Hashes below this lie in the lowest quarter of the signed range.
_LOW = -(2**63) + 2**62
#: Weight of a list's length in DivideSkip's number of long lists.
_MU = 0.0085


def _needed(n, percent: int):
    """Shingles that a set of ``n`` shares with any set it links to, at least."""
    return -(-n * percent // 100)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    for words in word_slices(texts, fold=True):
        hashes, whole = windows(words, size)
        hashes = hashes.view(np.int64)
        for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
            if b - a >= size:
                yield np.unique(hashes[a : b - size + 1])
            elif b > a:
                yield np.array([hash_of_few(words.hashes[a:b])])
            else:
                yield hashes[:0]


def hash_of_few(hashes: np.ndarray) -> np.int64:
    """Hash of a whole short word sequence, which depends on its length too."""
    total = np.uint64(len(hashes))
    with np.errstate(over="ignore"):
        for h in hashes:
            total = total * np.uint64(0x9E3779B97F4A7C15) + h
    return mix(np.array([total], np.uint64)).view(np.int64)[0]


def _set_id(s: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(mix(mix(s.view(np.uint64) + np.uint64(len(s))).sum(keepdims=True)).view(np.int64)[0]) if len(s) else 0


def _low_count(s: np.ndarray, percent: int) -> int:
    """Shingles in the low range, or as many as a link's rarest part has."""
    return max(int(np.searchsorted(s, _LOW)), len(s) - _needed(len(s), percent) + 1) if len(s) else 0


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *parts]))


def _summaries(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, low = [], [], []
            for s in shingle_sets(batch.column(1), size):
                ids.append(_set_id(s))
                n.append(len(s))
                low.append(s[: _low_count(s, percent)].copy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), _lists(low)], ["doc_id", "n_shingles", "set_id", "low"])

    return run


def _full_sets(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids, n, low, sets = 0, [], [], [], []
            held = 0
            for s in shingle_sets(batch.column(0), size):
                ids.append(_set_id(s))
                n.append(len(s))
                low.append(_low_count(s, percent))
                sets.append(s)
                held += len(s)
                at += 1
                if held > 500_000 or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(low, pa.int32()), _lists(sets)], ["set_id", "n", "n_low", "shingles"])
                    ids, n, low, sets, held = [], [], [], [], 0

    return run


def occurrence_links(ids: list[int], sets: list[np.ndarray], percent: int, asked: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect what is linked among ``sets``: a spanning forest of all links.

    With ``asked``, only links of the marked sets are searched.
    """
    links: list[tuple[int, int]] = []
    if len(sets) < 2:
        return links
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    heads = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    values, ends = every[heads], np.append(heads[1:], len(every))
    forest = Forest()
    for i, s in enumerate(sets):
        n = len(s)
        if not n or asked is not None and not asked[i]:
            continue
        at = np.searchsorted(values, s)
        length = ends[at] - heads[at]
        t = _needed(n, percent)
        if np.count_nonzero(length > 1) < t:
            continue
        at = at[np.argsort(length, kind="stable")]
        n_long = min(t - 1, int(t / (_MU * log2(length.max()) + 1)))
        lists = [owner[a:b].tolist() for a, b in zip(heads[at].tolist(), ends[at].tolist())]
        short, long = [x for x in lists[: n - n_long] if len(x) > 1], lists[n - n_long :]
        for j, hits in groupby(heapq.merge(*short)):
            if j == i or asked is None and j > i or forest.root(i) == forest.root(j):
                continue
            common, m = sum(1 for _ in hits), len(sets[j])
            least = -(-percent * (n + m) // (100 + percent))
            if common < t - n_long or min(n, m) < least:
                continue
            left = len(long)
            for x in long:
                if common + left < least:
                    break
                k = bisect_left(x, j)
                common += k < len(x) and x[k] == j
                left -= 1
            if not left and common >= least:
                forest.join(i, j)
                links.append((ids[i], ids[j]))
    return links


def _search(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["asked"].tolist() if "asked" in group else None
        links = occurrence_links(group["set_id"].tolist(), [np.asarray(x) for x in group["shingles"]], percent, asked)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``cluster`` for the sets that may link to another one.

    Sets are compared within bands of similar size only. A band is as wide as two linked
    sizes can differ, and a set is in its own band and the next, so linked sets share one.
    """
    band = F.floor(F.log("n") / (1.001 * log(100 / percent))) if percent < 100 else F.col("n")
    banded = sets.select("set_id", "n", "n_low", "shingles", F.explode(F.array(band, band + 1)).alias("band"))
    low = banded.select("set_id", "n", "n_low", "band", F.explode(F.slice("shingles", F.lit(1), F.col("n_low"))).alias("h"))
    lists = saved(low.groupBy("h", "band").agg(F.count("*").alias("df"), F.min("set_id").alias("first")).where("df > 1"), "shingle-lists")
    order = F.struct((F.col("h") >= _LOW).alias("late"), F.when(F.col("h") < _LOW, F.col("df")).otherwise(0).alias("df"), "h", "first")
    rarest = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n_low") - F.size("shared"))
    links = (
        low.join(lists, ["h", "band"])
        .groupBy("set_id", "n", "n_low", "band")
        .agg(F.sort_array(F.collect_list(order)).alias("shared"))
        .where(rarest > 0)
        .select("set_id", "band", F.explode(F.array_distinct(F.slice("shared", F.lit(1), rarest.cast("int")).getField("first"))).alias("first"))
        .where("set_id != first")
    )
    node = lambda name: F.xxhash64(name, "band")
    links = saved(links, "pointers")
    clusters = components(links.select(node("set_id").alias("a"), node("first").alias("b"))).withColumnRenamed("component", "cluster")
    nodes = links.select("set_id", "band").union(links.select("first", "band")).distinct()
    return saved(nodes.withColumn("node", node("set_id")).join(clusters, "node").select("set_id", "cluster"), "candidates")


def _with_partners(clusters: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """``clusters`` without the sets of large ones that share too little with the rest of theirs."""
    large = saved(clusters.groupBy("cluster").count().where(F.col("count") > block).select("cluster"), "large-clusters")
    if large.isEmpty():
        return clusters
    members = saved(clusters.join(large, "cluster", "left_semi"), "large-members")
    held = sets.join(members, "set_id").select("cluster", F.struct("set_id", "n").alias("set"), F.explode("shingles").alias("h"))
    held = held.groupBy("cluster", "h").agg(F.min("set").alias("set"), F.max("set").alias("other")).where("set = other")
    alone = held.groupBy("cluster", "set").agg(F.count("*").alias("alone"))
    apart = alone.where(F.col("alone") > F.col("set.n") - F.ceil(F.col("set.n") * percent / 100)).select("cluster", "set.set_id")
    return saved(clusters.join(saved(apart, "unlinked"), ["cluster", "set_id"], "left_anti"), "candidates")


def _links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever is linked."""
    clusters = _with_partners(_candidates(sets, percent), sets, percent, block)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members")).withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    sizes = saved(sizes, "cluster-sizes")
    bundles = max(1, clusters.count() // block)
    placed = saved(clusters.join(sizes, "cluster").select("set_id", "cluster", "blocks"), "clusters")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    ranked = placed.where("blocks > 1").withColumn("rank", F.row_number().over(Window.partitionBy("cluster").orderBy("set_id")))
    ties = ranked.where(F.col("rank") <= TIES).select("set_id", "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    small = placed.where("blocks = 1").select("set_id", F.lit(None).cast("long").alias("cluster"), F.pmod(F.xxhash64("cluster"), F.lit(bundles)).cast("int").alias("block"))
    large = placed.where("blocks > 1")
    places = small.unionByName(large.select("set_id", "cluster", own.alias("block"))).unionByName(ties).distinct()
    found = sets.join(saved(places, "places"), "set_id").select("cluster", "block", "set_id", "shingles").groupBy("cluster", "block").applyInPandas(_search(percent), "a long, b long")
    found = saved(found, "links")
    if large.isEmpty():
        return found

    parts = large.join(components(found).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    parts = saved(parts, "parts")
    main = saved(parts.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main")), "main-parts")
    apart = saved(parts.join(main, "cluster").where("component != main").select("set_id", "cluster", "blocks"), "apart")
    if apart.isEmpty():
        return found
    rounds = apart.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("rounds"))
    rounds = saved(rounds, "rounds")
    asked = apart.join(rounds, "cluster").select(
        "set_id", "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("set_id", F.lit(1)), "rounds").cast("int").alias("round"), F.lit(True).alias("asked")
    )
    against = large.join(rounds, "cluster").select("set_id", "cluster", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), F.lit(False).alias("asked"))
    places = asked.unionByName(against).groupBy("set_id", "cluster", "block", "round").agg(F.max("asked").alias("asked"))
    more = sets.join(saved(places, "places"), "set_id").select("cluster", "block", "round", "set_id", "shingles", "asked").groupBy("cluster", "block", "round").applyInPandas(_search(percent), "a long, b long")
    return found.unionByName(saved(more, "links"))


def overlap_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when ``100 * shared >= percent * united`` over their distinct
    shingles of ``words`` words, with A-Z lower-cased. ``component_id`` is the
    smallest id reachable by links, the document's own included.

    A text of fewer words counts as one shingle. Null, empty and blank texts have no
    shingle and link with nothing. Repeated rows stay repeated. A row without an id
    is grouped through texts with the same shingles only. Other columns are ignored.
    An empty table gives an empty result.
    """
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = saved(own.mapInArrow(_summaries(words, percent), "doc_id long, n_shingles long, set_id long, low array<long>"), "shingles")
    distinct = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n"))
    distinct = saved(distinct, "sets")
    held = rows.select("set_id", F.explode("low").alias("h")).groupBy("h").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    alone = held.where("set_id = other").groupBy("set_id").agg(F.count("*").alias("alone"))
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)
    possible = distinct.join(alone, "set_id", "left").where(F.coalesce("alone", F.lit(0)) <= spare)
    possible = saved(possible.select(F.col("first_id").alias("doc_id")).distinct(), "possible")
    sets = saved(own.join(possible, "doc_id", "left_semi").select("text").mapInArrow(_full_sets(words, percent), "set_id long, n long, n_low int, shingles array<long>").where("n > 0"), "full-sets")

    groups = components(_links(sets, percent, block)).withColumnRenamed("node", "set_id")
    joined = distinct.join(groups, "set_id", "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    joined = saved(joined, "members")
    lowest = saved(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "lowest")
    labels = saved(joined.join(lowest, "component").select("set_id", "component_id"), "labels")
    return rows.join(labels, "set_id", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that ``overlap_groups`` puts in a group with a smaller id.

    Rows with one id count as one document. A row without an id stays.
    """
    groups = overlap_groups(documents, id_column, text_column, words, percent)
    dropped = saved(groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct(), "near-copies")
    return documents.join(dropped, documents[id_column] == dropped["dropped_id"], "left_anti")
