"""Removal of word passages that an earlier document has already, by sharded FM-indexes.

A window of ``size`` consecutive words goes if the same words also start in a document
with a smaller id. Three steps find such windows without comparing documents:

1. A window's anchor is the smallest hash of its 5-word runs, so equal windows have
   equal anchors. Anchors that occur in one document only rule out their windows. A
   bit table of bounded size passes on the others, and a few more by chance.
2. Runs of windows with one anchor become segments. Equal segments merge into one
   that keeps the smallest document id, and segments with one anchor meet in one shard.
3. A segment of one document whose anchor no other segment has holds nothing repeated and
   drops out. Every shard builds an FM-index of the others. Backward search finds each window's
   occurrences, and their smallest id goes back to the documents.

Windows of very frequent anchors, say in a line that many documents share, are dealt
out one by one by their own hash, so no shard fills up with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.fm_index import FMIndex
from crease.llm.storage import saved
from crease.llm.words import WordSlice, windows, word_slices

ANCHOR_WORDS = 5
#: The bit table of shared anchors has 16 bits an anchor, up to this many (32 MB).
MOST_BITS = 1 << 28
#: An anchor is frequent with more than this share of all anchors, so at most 50,000 are.
FREQUENT = 1 / 50_000
SHARD_WORDS = 750_000


def _anchors(words: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of the window from each word on, and whether that window lies in one text."""
    runs, inside = windows(words, ANCHOR_WORDS)
    low = np.where(inside, runs, np.uint64(2**64 - 1))
    reach, wanted = 1, size - ANCHOR_WORDS + 1
    while reach < wanted:
        more = min(reach, wanted - reach)
        low = np.minimum(low, np.concatenate([low[more:], np.full(min(more, len(low)), 2**64 - 1, np.uint64)])[: len(low)])
        reach += more
    left = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(len(low))
    return low, left >= size


def _run_starts(values: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Whether a window starts a run of windows with one value in one text."""
    new = inside.copy()
    new[1:] &= (values[1:] != values[:-1]) | ~inside[:-1]
    return new


def _anchor_rows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in word_slices(batch.column(1)):
                low, inside = _anchors(words, size)
                new = _run_starts(low, inside)
                rows = words.row_of_word()[new] + words.first_row
                yield pa.RecordBatch.from_arrays([pa.array(low[new].view(np.int64)), ids.take(pa.array(rows))], ["anchor", "doc_id"])

    return run


def _segments(size: int, bits: np.ndarray, frequent: np.ndarray):
    """Segments of windows whose anchors may be shared; ``bits`` is indexed by an anchor's last bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, often = bits.value, frequent.value
        for batch in batches:
            for words in word_slices(batch.column(2)):
                low, inside = _anchors(words, size)
                at = low & np.uint64(64 * len(table) - 1)
                inside &= (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
                signed = low.view(np.int64)
                if len(often):
                    hot = often[np.minimum(np.searchsorted(often, signed), len(often) - 1)] == signed
                    signed = np.where(hot, windows(words, size)[0].view(np.int64), signed)
                new = _run_starts(signed, inside)
                new[1:] |= inside[1:] & (words.row_of_word()[1:] != words.row_of_word()[:-1])
                first = np.flatnonzero(new)
                count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
                rows = words.row_of_word()[first]
                raw = words.data.tobytes()
                texts = [raw[a:b] for a, b in zip(words.begin[first].tolist(), words.end[first + count + size - 2].tolist())]
                own = pa.array(rows + words.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array((first - words.starts[rows]).astype(np.int32)), pa.array(signed[first]), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "text_id", "start", "route", "segment"],
                )

    return run


def lowest_owners(segments: pa.Array, owners: np.ndarray, size: int) -> list[np.ndarray]:
    """Per segment and window of ``size`` words: the smallest owner of any segment that holds it."""
    hashes, lengths = [], []
    for words in word_slices(segments):
        hashes.append(words.hashes)
        lengths.append(np.diff(words.starts))
    lengths = np.concatenate(lengths)
    _, ids = np.unique(np.concatenate(hashes), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    of = np.repeat(np.arange(len(lengths)), lengths)
    symbols = np.zeros(len(ids) + len(lengths), np.int64)  # 0 ends each segment
    symbols[np.arange(len(ids)) + of] = ids + 1
    index = FMIndex(symbols, int(ids.max()) + 2, longest=size)
    segment_at = np.repeat(np.arange(len(lengths)), lengths + 1)
    owner = owners[segment_at[index.suffixes]]

    counts = lengths - size + 1
    heads = np.repeat(starts[:-1] + np.arange(len(lengths)), counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    lowest = np.repeat(owners, counts)
    for a in range(0, len(heads), 200_000):
        low, high = index.search(heads[a : a + 200_000], size)
        again = np.flatnonzero(high - low > 1)  # the others occur in their own segment only
        if len(again):
            begin, which = np.unique(low[again], return_inverse=True)
            end = np.zeros(len(begin), np.int64)
            end[which] = high[again]
            edges = np.stack([begin, end], 1).ravel()  # intervals of different windows never overlap
            best = np.minimum.reduceat(np.append(owner, np.iinfo(np.int64).max), edges)[::2]
            lowest[a + again] = best[which]
    return np.split(lowest, np.cumsum(counts)[:-1])


def _search_shard(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        _, route, others = np.unique(table.column("route").to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pc.or_(table.column("shared"), pa.array(others[route] > 1)))
        if not table.num_rows:
            return
        table = table.combine_chunks()
        column = lambda k: table.column(k).chunk(0)
        found = lowest_owners(column("segment"), column("owner").to_numpy(zero_copy_only=False), size)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        yield from pa.table({"key": column("key"), "lowest": pa.ListArray.from_arrays(offsets, np.concatenate(found))}).to_batches(max_chunksize=20_000)

    return run


def _kept(text: bytes, starts: np.ndarray, size: int) -> tuple[int, list[bytes]]:
    """Number of words, and those outside all windows of ``size`` words from ``starts`` on."""
    words = text.split()
    if not len(starts):
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(starts)
    change[starts] += 1
    np.add.at(change, starts + size, -1)
    return len(words), list(compress(words, np.cumsum(change)[:-1] == 0))


def _texts_and_windows(texts: pa.Array, windows: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    for text, starts in zip(texts, windows):
        yield (text.as_py() or "").encode(), np.zeros(0, int) if starts.values is None else starts.values.to_numpy(zero_copy_only=False)


def _digests(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in _texts_and_windows(batch.column(1), batch.column(2)):
                n, words = _kept(text, starts, size)
                kept = b" ".join(words)
                rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return run


def _shared_bits(shared: DataFrame, anchors: int) -> np.ndarray:
    """Bit table of the shared anchors, by their last bits: the first ones are mostly 0 in smallest hashes."""
    size = min(MOST_BITS, 1 << (max(1 << 12, 16 * anchors) - 1).bit_length())
    at = F.col("anchor").bitwiseAND(F.lit(size - 1))
    rows = shared.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def _repeated_windows(own: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_id`` and ``at``: word positions of the windows that a smaller id has too."""
    if size < ANCHOR_WORDS:
        raise ValueError(f"windows have {ANCHOR_WORDS} words at least")
    spark = own.sparkSession
    rows = own.select("doc_id", "text").mapInArrow(_anchor_rows(size), "anchor long, doc_id long")
    anchors = rows.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    shared = saved(anchors.where("low < high").select("anchor", "n"), "anchors")
    count, total = shared.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = _shared_bits(shared, count)
    frequent = shared.where(F.col("n") > max(1000, total * FREQUENT)).select("anchor").toArrow().column(0).to_numpy()
    bits, frequent = spark.sparkContext.broadcast(bits), spark.sparkContext.broadcast(np.sort(frequent))
    segments = saved(own.where("doc_id is not null").mapInArrow(_segments(size, bits, frequent), "doc_id long, text_id long, start int, route long, segment string"), "segments")

    distinct = segments.groupBy("route", "segment").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    distinct = distinct.select("route", "segment", "owner", (F.col("owner") < F.col("last")).alias("shared"), F.xxhash64("route", "segment").alias("key"))
    words = segments.agg(F.coalesce(F.sum(F.length("segment")), F.lit(0))).first()[0] / 6
    shards = int(max(spark.sparkContext.defaultParallelism, words / SHARD_WORDS))
    found = saved(distinct.repartition(shards, "route").mapInArrow(_search_shard(size), "key long, lowest array<long>"), "lowest")

    earlier = F.expr("filter(transform(lowest, (x, i) -> if(x < doc_id, start + i, -1)), p -> p >= 0)")
    hits = segments.select("doc_id", "text_id", "start", F.xxhash64("route", "segment").alias("key")).join(found.where("lowest is not null"), "key")
    hits = hits.select("doc_id", "text_id", earlier.alias("at")).where(F.size("at") > 0)
    return hits.groupBy("doc_id", "text_id").agg(F.flatten(F.collect_list("at")).alias("at"))


def _with_windows(documents: DataFrame, doc_id, text, size: int) -> DataFrame:
    """``documents`` with a column ``at``, null where no window goes."""
    own = documents.select(doc_id.cast("long").alias("doc_id"), F.xxhash64(text.cast("string")).alias("text_id"), text.cast("string").alias("text"))
    hits = _repeated_windows(own, size).withColumnsRenamed({"doc_id": "hit_id", "text_id": "hit_text"})
    rows = documents.select(F.struct("*").alias("document"), doc_id.cast("long").alias("doc_id"), F.xxhash64(text.cast("string")).alias("text_id"))
    return rows.join(hits, (F.col("doc_id") == F.col("hit_id")) & (F.col("text_id") == F.col("hit_text")), "left").select("document", "at")


def remove_repeated(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``, ``kept_text``.

    A word goes if a window of ``size`` words around it also starts in a document with
    a smaller id; windows are judged on the texts as they came. ``kept_text`` joins the
    other words by one space, and ``kept_sha256`` is the hex digest of its UTF-8 bytes.

    Null and blank texts have no words. Windows repeated within one document, or by rows
    with the same id, stay. A row without an id loses nothing and takes nothing. Repeated
    rows stay repeated; other columns are ignored. ``size`` is 5 words at least.
    """
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = _with_windows(own, F.col("doc_id"), F.col("text"), size).select("document.doc_id", "document.text", "at")
    return rows.mapInArrow(_digests(size), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def without_repeated(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50) -> DataFrame:
    """``documents`` with all their columns, their texts without the words that ``remove_repeated`` takes.

    A text that loses nothing stays as it is, white space included.
    """
    rows = _with_windows(documents, F.col(id_column), F.col(text_column), size).select("document.*", F.col("at").alias("cut at"))
    names = documents.columns
    at = names.index(text_column)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for whole, (text, starts) in zip(batch.column(at), _texts_and_windows(batch.column(at), batch.columns[-1])):
                texts.append(b" ".join(_kept(text, starts, size)[1]).decode() if len(starts) else whole.as_py())
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(cut, documents.schema)
