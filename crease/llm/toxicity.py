"""Toxic spans and documents by a linear-chain conditional random field.

Documents are labelled as a whole. Words that occur in toxic training documents far more
often than chance allows, each time between other words, label the tokens there. The
field learns from those tokens: a token's score adds weights of its word and of the
word's beginnings, so unseen forms of a known stem count too, and two more weights tie
neighbours together. Forward-backward gives every token's probability of being toxic.
Their sum over a document gives its score, and likely tokens give the offending spans.

Both passes of forward-backward are chains of fractions ``(p + q x) / (u + v x)``. Such
fractions compose, so chunks of the token stream run side by side in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.labelled import SAMPLE, fitted, held_out, training_sample
from crease.llm.words import WordSlice, mix, word_slices

#: Bytes of a word's beginning that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
WEIGHTS = 1 << 19
ROUNDS = 40
CHUNK = 256
#: Clean texts that the field learns from, for each toxic one.
OTHERS = 1


def token_features(words: WordSlice) -> list[np.ndarray]:
    """Weight rows of each token: one for its word and one for each beginning."""
    forms = [words.hashes, *(words.beginnings(n) for n in BEGINNINGS)]
    return [(mix(h + np.uint64(k)) % np.uint64(WEIGHTS)).astype(np.int32) for k, h in enumerate(forms)]


def run_chain(p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """All values of ``x[t] = (p[t] + q[t] x[t-1]) / (u[t] + v[t] x[t-1])``; ``q[0] = v[0] = 0``."""
    n = len(p)
    chunks = -(-n // CHUNK)
    p, q, u, v = (np.concatenate([a, np.full(chunks * CHUNK - n, fill)]).reshape(chunks, CHUNK).T for a, fill in ((p, 1.0), (q, 0.0), (u, 1.0), (v, 0.0)))
    whole = np.empty((4, CHUNK, chunks))
    a, b, c, d = np.zeros(chunks), np.ones(chunks), np.ones(chunks), np.zeros(chunks)
    for k in range(CHUNK):
        a, b, c, d = p[k] * c + q[k] * a, p[k] * d + q[k] * b, u[k] * c + v[k] * a, u[k] * d + v[k] * b
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
        whole[:, k] = a, b, c, d
    enter, x = np.empty(chunks), 1.0
    for k, (e, f, g, h) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        enter[k] = x
        x = (e + f * x) / (g + h * x)
    a, b, c, d = whole
    return ((a + b * enter) / (c + d * enter)).T.ravel()[:n]


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(WEIGHTS, np.float32))
    #: Log weight of a toxic token, of a change between neighbours, and of two toxic neighbours.
    chain: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0]))
    #: Document logit: constant, and weight of the log of the summed toxicity.
    document: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0]))

    def emission(self, features: list[np.ndarray]) -> np.ndarray:
        return np.exp(np.clip(sum(self.weights[f] for f in features) + self.chain[0], -30, 30).astype(np.float64))

    def marginals(self, e: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's odds of being toxic, and its forward and backward part.

        ``e`` has the tokens' own odds; ``first`` and ``last`` mark the ends of texts.
        """
        change, both = np.exp(self.chain[1:])
        forward = run_chain(np.where(first, e, change * e), np.where(first, 0, both * e), np.ones(len(e)), np.where(first, 0, change))
        after = np.append(e[1:], 1.0)
        backward = run_chain(*(a[::-1] for a in (np.where(last, 1, change), np.where(last, 0, both * after), np.ones(len(e)), np.where(last, 0, change * after))))[::-1]
        return forward * backward, forward, backward

    def tokens(self, words: WordSlice) -> np.ndarray:
        """Each token's probability of being toxic."""
        if not len(words.hashes):
            return np.zeros(0)
        first = np.zeros(len(words.hashes) + 1, bool)
        first[words.starts] = True
        odds = self.marginals(self.emission(token_features(words)), first[:-1], first[1:])[0]
        return odds / (1 + odds)

    def summed(self, probability: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(-np.log1p(-np.minimum(probability, 1 - 1e-9)))])
        return np.log(np.maximum(total[starts[1:]] - total[starts[:-1]], 0) + 1e-3)

    def scores(self, summed: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document[0] + self.document[1] * summed, -30, 30)))


def toxic_tokens(features: list[np.ndarray], hashes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens of toxic texts have a feature that chance doesn't explain there.

    A feature counts once for each pair of neighbouring words, so copies of a text add
    nothing. It is toxic if nine in ten of its places are in toxic texts, and its gain in
    log-likelihood over the overall rate is more than that of the luckiest chance feature.
    """
    around = mix(np.roll(hashes, 1) * np.uint64(3) + np.roll(hashes, -1))
    label = np.zeros(len(hashes), bool)
    for f in features:
        places = np.unique(mix(around + f.astype(np.uint64)), return_index=True)[1]
        all_at = np.bincount(f[places], minlength=WEIGHTS)
        toxic_at = np.bincount(f[places], weights=toxic[places], minlength=WEIGHTS)
        rate = np.clip(toxic[places].mean(), 1e-6, 1 - 1e-6)
        share = np.clip(toxic_at / np.maximum(all_at, 1), 1e-9, 1 - 1e-9)
        gain = toxic_at * np.log(share / rate) + (all_at - toxic_at) * np.log((1 - share) / (1 - rate))
        known = (share >= 0.9) & (gain > np.log(max(1, np.count_nonzero(all_at))) + 1)
        label |= known[f]
    return label & toxic


@dataclass
class Tokens:
    """Token features of some texts; those of text ``k`` are ``starts[k]`` to ``starts[k + 1]``."""

    features: list[np.ndarray]
    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        features: list[list[np.ndarray]] = [[] for _ in range(len(BEGINNINGS) + 1)]
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, int)]
        for words in word_slices(texts, fold=True, punctuation=False):  # a slice holds far more than its tokens need
            for own, more in zip(features, token_features(words)):
                own.append(more)
            hashes.append(words.hashes)
            counts.append(np.diff(words.starts))
        return cls([np.concatenate(f) for f in features], np.concatenate(hashes), np.cumsum(np.concatenate(counts)))

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        marks = np.zeros(len(self.hashes) + 1, bool)
        marks[self.starts] = True
        return marks[:-1], marks[1:]

    def subset(self, texts: np.ndarray) -> tuple[Tokens, np.ndarray]:
        """The tokens of the marked texts, and which they are."""
        counts = np.diff(self.starts)
        chosen = np.repeat(texts, counts)
        return Tokens([f[chosen] for f in self.features], self.hashes[chosen], np.concatenate([[0], np.cumsum(counts[texts])])), chosen


def fit_field(model: ToxicityModel, tokens: Tokens, y: np.ndarray) -> None:
    """Raises the likelihood of the token labels ``y`` by gradient steps of adaptive size."""
    first, last = tokens.ends()
    within = np.flatnonzero(~last)
    seen = np.array([y.sum(), np.count_nonzero(y[within] != y[within + 1]), (y[within] * y[within + 1]).sum()])
    squares, chain_squares = np.zeros(WEIGHTS, np.float32), np.zeros(3)
    for _ in range(ROUNDS):
        e = model.emission(tokens.features)
        odds, forward, backward = model.marginals(e, first, last)
        probability = odds / (1 + odds)
        change, both = np.exp(model.chain[1:])
        ahead = e[within + 1] * backward[within + 1]
        pairs = np.stack([np.ones(len(within)), change * ahead, change * forward[within], both * forward[within] * ahead])
        pairs /= pairs.sum(0)
        gradient = seen - np.array([probability.sum(), (pairs[1] + pairs[2]).sum(), pairs[3].sum()]) - 0.1 * model.chain
        chain_squares += gradient**2
        model.chain += 0.5 * gradient / np.sqrt(chain_squares + 1e-6)
        for f in tokens.features:
            g = np.bincount(f, weights=y - probability, minlength=WEIGHTS).astype(np.float32) - 0.01 * model.weights
            squares += g * g
            model.weights += 0.5 * g / np.sqrt(squares + 1e-2)


def fit_toxicity(texts: pa.Array, labels: np.ndarray, others: int = OTHERS) -> ToxicityModel:
    """Labels tokens and fits the field, then the document score on all texts.

    The field learns from the toxic texts and up to ``others`` times as many clean ones, at
    least 50. Without texts of both labels, every score is the share of toxic texts.
    """
    model = ToxicityModel()
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.document[0] = np.log(share / (1 - share))
    if not len(labels) or labels.min() == labels.max():
        return model
    tokens = Tokens.of(texts)
    if not len(tokens.hashes):
        return model
    y = toxic_tokens(tokens.features, tokens.hashes, np.repeat(labels == 1, np.diff(tokens.starts)))
    clean = np.flatnonzero(labels == 0)
    chosen = labels == 1
    chosen[clean[: max(50, others * np.count_nonzero(chosen))]] = True
    part, rows = tokens.subset(chosen)
    y = y[rows].astype(np.float64)
    del tokens, rows
    fit_field(model, part, y)
    del part

    summed = [model.summed(model.tokens(words), words.starts) for words in word_slices(texts, fold=True, punctuation=False)]
    x = np.stack([np.ones(len(labels)), np.concatenate(summed)])
    for _ in range(30):  # Newton steps of a logistic regression with a slight pull to zero
        p = 1 / (1 + np.exp(-np.clip(model.document @ x, -30, 30)))
        pull = np.array([0.01, 0.1])
        model.document += np.linalg.solve((x * np.maximum(p * (1 - p), 1e-6)) @ x.T + np.diag(pull), x @ (labels - p) - pull * model.document)
    return model


def _score(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for words in word_slices(batch.column(1), fold=True, punctuation=False):
                probability = model.value.tokens(words)
                scores.append(model.value.scores(model.value.summed(probability, words.starts)))
                own: list[list] = [[] for _ in range(words.rows)]
                toxic = np.flatnonzero(probability >= 0.5)
                rows = np.searchsorted(words.starts, toxic, "right") - 1
                for r, a, b in zip(rows.tolist(), (words.begin[toxic] - words.bounds[rows]).tolist(), (words.end[toxic] - words.bounds[rows]).tolist()):
                    own[r].append({"begin": a, "end": b})
                spans += own
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return run


def _fitted(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, sample: int):
    model = fitted(training_sample(documents, labels, label_column, id_column, text_column, sample), fit_toxicity)
    return documents.sparkSession.sparkContext.broadcast(model)


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``spans``.

    ``score`` is the probability that a document is labelled toxic, from its whole text
    alone; ``predicted`` is 1 from ``threshold`` on. ``spans`` has the UTF-8 byte offsets
    of the words that are likelier toxic than not. The model is fitted on up to ``sample``
    labelled documents, without those held out, in one task. Null and empty texts have no
    words and no spans. Repeated rows stay repeated; other columns are ignored; null labels
    and labels other than 0 and 1 are skipped. An empty table gives an empty result.
    """
    model = _fitted(documents, labels, id_column, text_column, label_column, sample)
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    scored = own.mapInArrow(_score(model), "doc_id long, score double, spans array<struct<begin: long, end: long>>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


def without_toxic(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The documents that ``score_toxicity`` doesn't predict to be toxic, with all their columns.

    Texts without words stay, and so does every text if the labels taught no toxic word.
    """
    model = _fitted(documents, labels, id_column, text_column, label_column, sample)
    at = documents.columns.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay = [np.zeros(0, bool)]
            for words in word_slices(batch.column(at), fold=True, punctuation=False):
                scores = model.value.scores(model.value.summed(model.value.tokens(words), words.starts))
                stay.append((scores < threshold) | (np.diff(words.starts) == 0) | ~model.value.weights.any())
            yield batch.filter(pa.array(np.concatenate(stay)))

    return documents.mapInArrow(keep, documents.schema)
