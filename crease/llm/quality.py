"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. A word's own vector adds up the index
vectors of its neighbours in all documents; words that those hardly hold share the
vector of their form (ending, case, length). A document is the mean of its word vectors,
with the mean of its neighbouring index vectors multiplied, which shows repetition. A
two-layer network turns that into a probability, whose temperature is set on texts that
the network didn't learn from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.labelled import SAMPLE, fitted, held_out, training_sample
from crease.llm.words import WordSlice, mix, word_slices

SIZE = 32
#: Most words with a vector of their own, vectors for word forms, and how often a known word occurs at least.
KNOWN, FORMS, OFTEN = 1 << 16, 1 << 12, 20
#: Rows in which words are counted by hash, to find those that may be frequent.
COUNTERS = 1 << 18
HIDDEN, ROUNDS, BATCH = 24, 60, 256
#: Slices in which tasks pass on their sums.
SLICES = 64
#: Bytes of text read at a time: more than elsewhere, as longer slices repeat more of their words.
READ_BYTES = 2 << 20

_index = np.random.default_rng(11).choice(np.array([-1, 0, 1], np.float32), (1 << 12, SIZE), p=[0.25, 0.5, 0.25])


def _form(words: WordSlice) -> np.ndarray:
    """A row for each word's form: its last two bytes, capitals and length."""
    upper = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum((words.data >= 65) & (words.data <= 90), out=upper[1:])
    capitals = np.minimum(upper[words.end] - upper[words.begin], 2)
    length = np.minimum((words.end - words.begin) // 4, 7)
    last = words.data[words.end - 1].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(words.end - 2, words.begin)]
    return (mix(last * np.uint64(64) + (capitals * 8 + length).astype(np.uint64)) % np.uint64(FORMS)).astype(np.int64)


def _rows(words: WordSlice, known: np.ndarray) -> np.ndarray:
    """The vector of each word: its own if it is among the sorted hashes ``known``, else that of its form."""
    if not len(known):
        return KNOWN + _form(words)
    own = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    return np.where(known[own] == words.hashes, own, KNOWN + _form(words))


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each text's rows; zero for a text without words."""
    out = np.zeros((len(starts) - 1, values.shape[1]), np.float32)
    some = np.flatnonzero(np.diff(starts))
    if len(some):
        out[some] = np.add.reduceat(values, starts[some], axis=0) / np.diff(starts)[some, None]
    return out


@dataclass
class QualityModel:
    known: np.ndarray  # sorted hashes of the words with a vector of their own
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def features(self, words: WordSlice) -> np.ndarray:
        index = _index[(words.hashes >> np.uint64(52)).astype(np.int64)]
        pairs = np.zeros_like(index)
        pairs[:-1] = index[:-1] * index[1:]
        size = np.log1p(np.diff(words.starts)).astype(np.float32)[:, None]
        return np.concatenate([_means(self.vectors[_rows(words, self.known)], words.starts), _means(pairs, words.starts), size], axis=1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, words: WordSlice) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.features(words)) / self.temperature, -30, 30)))


def _add_counts(total: np.ndarray, words: WordSlice) -> None:
    total += np.bincount((words.hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)


def _add_neighbours(known: np.ndarray):
    def add(total: np.ndarray, words: WordSlice) -> None:
        """Adds each word's neighbours to its row, every distinct pair once with its count."""
        rows, text = _rows(words, known), words.row_of_word()
        same = text[1:] == text[:-1]
        left, right = rows[:-1][same], rows[1:][same]
        pairs, counts = np.unique(np.concatenate([left * len(_index) + right % len(_index), right * len(_index) + left % len(_index)]), return_counts=True)
        row = pairs // len(_index)
        heads = np.flatnonzero(np.diff(row, prepend=-1))
        if len(heads):
            near = _index[pairs % len(_index)] * counts[:, None].astype(np.float32)
            total.reshape(-1, SIZE)[row[heads]] += np.add.reduceat(near, heads, axis=0).astype(np.int64)

    return add


def _sum_over(texts: DataFrame, add, size: int) -> np.ndarray:
    """What ``add`` adds to ``size`` whole numbers for the words of all texts.

    Each task sums up its own texts; the sums are then added slice by slice, also in tasks.
    """
    bounds = np.linspace(0, size, SLICES + 1).astype(int).tolist()

    def batch_of(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "sums"])

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for words in word_slices(batch.column(0), limit=READ_BYTES):
                add(total, words)
        yield batch_of({k: total[a:b] for k, (a, b) in enumerate(zip(bounds, bounds[1:]))})

    def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield batch_of(sums)

    schema = "slice int, sums binary"
    found = texts.mapInArrow(own, schema).repartition("slice").mapInArrow(together, schema).toArrow()
    total = np.zeros(size, np.int64)
    for k, part in zip(found.column(0).to_pylist(), found.column(1)):
        total[bounds[k] : bounds[k + 1]] += np.frombuffer(part.as_buffer(), np.int64)
    return total


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that occur ``OFTEN`` times and make up a ``KNOWN``-th of all words.

    So there are ``KNOWN`` of them at most, in a corpus of any size. Words are first counted
    together by hash; only those in a row that reaches the bound are then counted by themselves.
    """
    together = _sum_over(texts, _add_counts, COUNTERS)
    least = max(OFTEN, -(-int(together.sum()) // KNOWN))
    maybe = together >= least

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(0), limit=READ_BYTES):
                found = words.hashes[maybe[(words.hashes % np.uint64(COUNTERS)).astype(np.int64)]]
                own, uses = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(uses)], ["word", "uses"])

    uses = texts.mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    return np.sort(uses.where(F.col("uses") >= least).select("word").toArrow().column("word").to_numpy().view(np.uint64))


def word_vectors(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """From all rows of a single text column: which words have a vector of their own, and all vectors."""
    known = _frequent_words(texts)
    vectors = _sum_over(texts, _add_neighbours(known), (KNOWN + FORMS) * SIZE).reshape(-1, SIZE).astype(np.float32)
    return known, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _train(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Two layers fitted by Adam with weight decay."""
    rng = np.random.default_rng(5)
    params = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(ROUNDS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // BATCH)):
            hidden = np.tanh(x[rows] @ params[0] + params[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ params[2] + params[3], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * params[2] * (1 - hidden**2)
            step += 1
            for k, g in enumerate([x[rows].T @ back + 1e-4 * params[0], back.sum(0), hidden.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]):
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                params[k] -= 0.005 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def fit_quality(texts: pa.Array, labels: np.ndarray, known: np.ndarray, vectors: np.ndarray) -> QualityModel:
    """Fits on four texts in five and sets the temperature on the others.

    Without texts of both labels, every score is the share of label 1 (a half if there is none).
    """
    model = QualityModel(known, vectors, np.zeros(2 * SIZE + 1), np.ones(2 * SIZE + 1), (), 1.0)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(labels) < 10 or labels.min() == labels.max():
        model.layers = (np.zeros((2 * SIZE + 1, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
        return model
    x = np.concatenate([model.features(words) for words in word_slices(texts, limit=READ_BYTES)])
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-3
    check = np.arange(len(x)) % 5 == 0
    model.layers = _train((x[~check] - model.centre) / model.spread, labels[~check])
    logits, y = model.logits(x[check]), labels[check]
    tried = np.geomspace(0.5, 8, 41)
    loss = [np.logaddexp(0, np.where(y == 1, -1, 1) * logits / t).mean() for t in tried]
    model.temperature = float(tried[int(np.argmin(loss))])
    return model


def _score(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.scores(words) for words in word_slices(batch.column(1), limit=READ_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return run


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``score`` is the probability that a document is labelled 1, from its whole text alone;
    ``predicted`` is 1 from ``threshold`` on. Word vectors come from all documents, without
    labels; the model is fitted on up to ``sample`` labelled ones, without those held out, in one
    task. Null and empty texts are scored as texts without words. Repeated rows stay repeated;
    other columns are ignored; null labels and labels other than 0 and 1 are skipped. An empty
    table gives an empty result.
    """
    known, vectors = word_vectors(documents.select(F.col(text_column).cast("string").alias("text")))
    data = training_sample(documents, labels, label_column, id_column, text_column, sample)
    model = fitted(data, partial(fit_quality, known=known, vectors=vectors))
    model = documents.sparkSession.sparkContext.broadcast(model)
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    scored = own.mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
