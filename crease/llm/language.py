"""Languages of documents by rank-order profiles of letter n-grams.

A language's profile ranks the n-grams that its documents use most. A document is ranked in
the same way, and speaks the language in whose profile its n-grams are least out of place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.words import mix

SIZES = (1, 2, 3)
#: N-grams in a profile.
RANKS = 400
UNKNOWN = "und"
#: Characters counted at once, and distinct n-grams that a task gathers before it passes them on.
SLICE, GATHERED = 1 << 20, 1 << 21
#: Bits that identify an n-gram; the others tell whose it is.
GRAM_BITS = np.uint64(40)
_GRAM = np.uint64((1 << 40) - 1)


@cache
def _letters() -> np.ndarray:
    """Lower-case letter by code point, 0 for everything else."""
    points = range(0x110000)
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in points), np.uint32, len(points))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]


def gram_counts(texts: list[str], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each owner's texts have each n-gram of a word; the key is owner and n-gram in one.

    Words are runs of letters. Their ends count as a letter of their own.
    """
    letters = _letters()[np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(owners.astype(np.uint64), [len(t) + 1 for t in texts])
    used = letters > 0
    used[1:] |= used[:-1]  # one end of word is enough
    letters, owner = letters[used], owner[used] << GRAM_BITS
    # An end ahead of the first word makes every word begin and end with one.
    letters = np.concatenate([[np.uint32(0)], letters])
    grams = []
    for size in SIZES:
        if len(letters) <= size:
            continue
        n = len(letters) - size + 1
        code = np.full(n, size, np.uint64)
        whole = np.ones(n, bool)
        for k in range(size):
            code = code * np.uint64(0x9E3779B97F4A7C15) + letters[k : k + n]
            if size == 1 or 0 < k < size - 1:
                whole &= letters[k : k + n] > 0
        last = np.arange(size - 1, len(letters)) - 1  # the owner of an n-gram is that of its last letter
        keep = whole & (last >= 0)
        grams.append((mix(code[keep]) & _GRAM) | owner[last[keep]])
    keys = np.sort(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
    heads = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[heads], np.diff(np.append(heads, len(keys)))


def _slices(texts: Iterable[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Texts with their numbers, about ``SLICE`` characters at once; longer ones are parted, mostly at a space."""
    parts: list[str] = []
    numbers: list[int] = []
    size = 0
    for k, text in enumerate(texts):
        text, at = text or "", 0
        while True:
            stop = len(text)
            if stop - at > SLICE:
                space = text.rfind(" ", at, at + SLICE)
                stop = space + 1 if space > at else at + SLICE
            parts.append(text[at:stop])
            numbers.append(k)
            size += stop - at
            if size >= SLICE:
                yield parts, numbers
                parts, numbers, size = [], [], 0
            at = stop
            if at >= len(text):
                break
    if parts:
        yield parts, numbers


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams in a task's texts."""
    languages: dict[str, int] = {}
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def batch_of() -> pa.RecordBatch:
        names = pa.array(list(languages), pa.string()).take(pa.array((keys >> GRAM_BITS).astype(np.int64)))
        return pa.RecordBatch.from_arrays([names, pa.array((keys & _GRAM).astype(np.int64)), pa.array(counts)], ["lang", "gram", "uses"])

    for batch in batches:
        own = np.array([languages.setdefault(x, len(languages)) for x in batch.column(0).to_pylist()], np.uint64)
        for parts, numbers in _slices(x.as_py() for x in batch.column(1)):
            more, times = gram_counts(parts, own[numbers])
            keys, counts = _merged(np.concatenate([keys, more]), np.concatenate([counts, times]))
            if len(keys) > GATHERED:
                yield batch_of()
                keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield batch_of()


def language_profiles(documents: DataFrame, lang_column: str = "lang", text_column: str = "text", ranks: int = RANKS) -> DataFrame:
    """``lang``, ``gram`` (40 bits of its hash) and ``rank`` from 0 of each language's most used n-grams, from all texts."""
    own = documents.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).where("lang is not null and text is not null")
    uses = own.mapInArrow(_learn, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    order = Window.partitionBy("lang").orderBy(F.col("uses").desc(), "gram")
    return uses.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < ranks).select("lang", "gram", "rank")


class Profiles:
    """The profiles of all languages as one table of ranks."""

    def __init__(self, rows: pa.Table, ranks: int) -> None:
        self.ranks = ranks
        self.languages = sorted(set(rows.column("lang").to_pylist()))
        of = {lang: k for k, lang in enumerate(self.languages)}
        self.grams, place = np.unique(rows.column("gram").to_numpy().astype(np.uint64), return_inverse=True)
        self.table = np.full((len(self.grams) + 1, len(self.languages)), ranks, np.int32)
        self.table[place, [of[x] for x in rows.column("lang").to_pylist()]] = rows.column("rank").to_numpy()

    def judge(self, keys: np.ndarray, counts: np.ndarray, texts: int) -> tuple[list[str], np.ndarray]:
        """The nearest language and its score for each of ``texts`` owners."""
        best, score = np.full(texts, -1), np.zeros(texts)
        owner = (keys >> GRAM_BITS).astype(np.int64)
        order = np.lexsort((keys, -counts, owner))
        owner, grams = owner[order], (keys & _GRAM)[order]
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        rank = np.arange(len(owner)) - np.repeat(heads, np.diff(np.append(heads, len(owner))))
        top = rank < self.ranks
        owner, grams, rank = owner[top], grams[top], rank[top]
        if len(owner) and self.languages:
            place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            place[self.grams[place] != grams] = len(self.grams)
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            # A missing n-gram is out of place by as much as can be.
            places = self.table[place]
            far = np.where(places == self.ranks, self.ranks, np.abs(places - rank[:, None]))
            distance = np.add.reduceat(far, heads, axis=0) / (self.ranks * np.diff(np.append(heads, len(owner))))[:, None]
            best[owner[heads]] = distance.argmin(1)
            score[owner[heads]] = 1 - distance.min(1)
        return [self.languages[k] if k >= 0 else UNKNOWN for k in best.tolist()], score


def _identify(profiles):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores, first = [], [np.zeros(0)], 0
            keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

            def settle(stop: int) -> None:
                """Judges the texts ahead of ``stop``, whose n-grams are all counted."""
                nonlocal keys, counts, first
                at = np.searchsorted(keys, np.uint64(stop) << GRAM_BITS)
                langs, own = profiles.value.judge(keys[:at] - (np.uint64(first) << GRAM_BITS), counts[:at], stop - first)
                found.extend(langs)
                scores.append(own)
                keys, counts, first = keys[at:], counts[at:], stop

            for parts, numbers in _slices(x.as_py() for x in batch.column(1)):
                more, times = gram_counts(parts, np.array(numbers))
                keys, counts = _merged(np.concatenate([keys, more]), np.concatenate([counts, times]))
                settle(numbers[-1])
            settle(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(np.concatenate(scores))], ["doc_id", "lang_pred", "score"])

    return run


def held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id; its language is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", ranks: int = RANKS) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    Profiles are learnt from the text and language of all documents that have a language and
    aren't held out. ``score`` is 1 for a document whose n-grams are ranked as in the profile
    of ``lang_pred``, and 0 if none of them is in it. A null text, and one without letters, is
    ``und`` with score 0, as is every text if no language can be learnt. Ties go to the
    language first in order. Repeated rows stay repeated; other columns are ignored.

    The profiles go to the driver and to every task: ``ranks`` rows per language, whatever
    the number of documents.
    """
    known = documents.where(~held_out(F.col(id_column)))
    profiles = Profiles(language_profiles(known, lang_column, text_column, ranks).toArrow(), ranks)
    shared = documents.sparkSession.sparkContext.broadcast(profiles)
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = own.mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
