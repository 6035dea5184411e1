"""Packing documents into fixed-length token sequences, in order.

Documents are tokenized and laid end to end. Dynamic programming chooses where one
sequence ends and the next begins: at the end of a document at no cost, at the end of a
sentence or elsewhere at a penalty, each weighed against the padding that it saves. The
best start of a sequence is the minimum of a sliding window, which a monotone queue
gives in constant time, so the plan is linear in the number of possible cuts.

Each task packs its own documents in runs of bounded size, without a shuffle.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LENGTH = 4096
#: Padding tokens that a cut is worth: at a sentence's end, and elsewhere.
SENTENCE_CUT, OTHER_CUT = 4, 48
#: Where no sentence ends for this many tokens, cuts are allowed as often.
LONGEST_UNCUT = 512
TOKENS_IN_RUN = 1_000_000
WORDS_KEPT = 400_000
#: Token ids looked up together, as the lookup takes several times their memory.
IDS_AT_ONCE = 1 << 18


class Words:
    """Token ids of texts, tokenized word by word.

    No token spans a space, so a text's ids are those of its space-separated parts. Letters
    and marks never share a token either, so a word's ids are those of its letters and of
    the marks behind them. The ids of up to ``WORDS_KEPT`` parts are remembered.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {"": b""}
        self.normalize, self.split, self.merge = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.lower_case = self.normalize("A") == "a"
        self.letters = Letters(self)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>") and token[:-4] and not token[:-4].strip(".!?")]
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_sentence[ends] = True

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        parts = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > WORDS_KEPT:
                self.known = {"": b""}
            for part in parts:
                if part not in self.known:
                    self._learn(part)
            return b"".join(map(self.known.__getitem__, parts))

    def _learn(self, part: str) -> None:
        stem = part.rstrip(punctuation)
        # In lower case, the dotted capital I is a letter and a mark.
        if not stem.isalpha() or not (stem.isascii() or stem.lower().isalpha()):
            self.known[part] = self._alone(part)
            return
        if stem not in self.known:
            self.known[stem] = self._letters(stem)
        if part != stem:
            marks = part[len(stem) :]
            if marks not in self.known:
                self.known[marks] = self._alone(marks)
            self.known[part] = self.known[stem] + self.known[marks]

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters, which goes to the tokenizer's merges directly."""
        if word.isascii():
            piece = word.lower() if self.lower_case else word
        elif is_normalized("NFC", word):
            piece = word.translate(self.letters)
        else:
            ((piece, _),) = self.split(self.normalize(word))
        return array("I", [token.id for token in self.merge(piece)]).tobytes()

    def _alone(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()


class Letters(dict):
    """The form in which the tokenizer merges each letter, looked up once."""

    def __init__(self, words: Words) -> None:
        self.words = words

    def __missing__(self, point: int) -> str:
        found = self[point] = "".join(piece for piece, _ in self.words.split(self.words.normalize(chr(point))))
        return found


_loaded: dict[str, Words] = {}


def _words(model: str) -> Words:
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Words(model)
    return _loaded[model]


def _padding(length: int, most: int) -> int:
    """Sequences are padded to ``most`` tokens unless their length is a power of two."""
    return 0 if length & (length - 1) == 0 else most - length


def plan_cuts(at: np.ndarray, penalty: np.ndarray, most: int = LENGTH, other: int = OTHER_CUT) -> list[int]:
    """Sequence ends with the least padding plus penalties.

    ``at`` has the allowed cuts in order, from 0 to the number of tokens, no more than
    ``most`` apart; ``penalty`` what each costs. The rest after the last full sequence
    is split into powers of two where that costs less than its padding.
    """
    places, costs = at.tolist(), penalty.tolist()
    best, back = [0.0] * len(places), [0] * len(places)
    queue = deque([(0.0, 0)])
    total = places[-1]
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - most:
            queue.popleft()
        value, i = queue[0]
        cost = value + most - here + costs[j]
        best[j], back[j] = cost, i
        value = cost + here
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, j))
    if len(places) == 1:
        return []

    def rest(length: int) -> int:
        return min(_padding(length, most), other * (length.bit_count() - 1))

    last = min((i for i in range(int(np.searchsorted(at, total - most)), len(places) - 1)), key=lambda i: best[i] + rest(total - places[i]))
    ends, i = [], last
    while i:
        ends.append(places[i])
        i = back[i]
    ends.reverse()
    left, end = total - places[last], places[last]
    if other * (left.bit_count() - 1) < _padding(left, most):
        while left:
            part = 1 << (left.bit_length() - 1)
            end, left = end + part, left - part
            ends.append(end)
    else:
        ends.append(total)
    return ends


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts of a run of documents and their penalties."""
    cost = np.full(len(ids) + 1, OTHER_CUT, np.int16)
    for a in range(0, len(ids), IDS_AT_ONCE):
        part = ids[a : a + IDS_AT_ONCE]
        cost[a + 1 : a + 1 + len(part)][ends_sentence[np.minimum(part, len(ends_sentence) - 1)]] = SENTENCE_CUT
    cost[document_ends] = 0
    cost[0] = 0
    at = np.flatnonzero(cost < OTHER_CUT)
    gaps = np.flatnonzero(np.diff(at) > LONGEST_UNCUT)
    more = [np.arange(at[g] + LONGEST_UNCUT, at[g + 1], LONGEST_UNCUT) for g in gaps]
    at = np.sort(np.concatenate([at, *more])) if more else at
    return at, cost[at]


SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pack(model, end_id: int):
    def pieces(documents: list[int | None], ends: list[int], held: bytearray, first_sequence: int, words: Words) -> tuple[pa.RecordBatch, int]:
        ids, ends = np.frombuffer(held, "<u4"), np.array(ends)
        sizes = np.diff(ends, prepend=0)
        cuts = np.array(plan_cuts(*possible_cuts(ids, ends, words.ends_sentence)))
        bounds = np.unique(np.concatenate([[0], ends, cuts]))
        begin, length = bounds[:-1], np.diff(bounds)
        of = np.searchsorted(ends, begin, "right")
        sequence = np.searchsorted(cuts, begin, "right")
        columns = [
            pa.array([documents[k] for k in of.tolist()], pa.int64()),
            pa.array(begin - (ends - sizes)[of]),
            pa.array(length),
            pa.array(sizes[of]),
            pa.array(sequence + first_sequence),
            pa.array(begin - np.concatenate([[0], cuts])[sequence]),
            pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(held)]),  # the pieces are all ids in order
        ]
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SCHEMA.split(", ")]), first_sequence + len(cuts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _words(model.value), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        documents, ends, held = [], [], bytearray()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held += words.ids(text.as_py() or "")
                held += end
                documents.append(doc)
                ends.append(len(held) // 4)
                if ends[-1] >= TOKENS_IN_RUN:
                    found, sequence = pieces(documents, ends, held, sequence, words)
                    documents, ends, held = [], [], bytearray()
                    yield found
        if documents:
            yield pieces(documents, ends, held, sequence, words)[0]

    return run


def pack_documents(documents: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2) -> DataFrame:
    """Pieces of documents in sequences of at most 4096 tokens.

    A document is its text's token ids and then ``end_id``. One row per piece: ``doc_id``,
    ``start`` (ids of its document before it), ``length``, ``doc_tokens`` (ids of its
    document), ``sequence_id``, ``offset`` (its place in the sequence) and ``ids``
    (little-endian unsigned 32-bit). Sequences keep the documents' order and fill without
    gaps. They are to be padded to 4096 tokens, unless their length is a power of two.

    ``tokenizer`` is a ``tokenizers`` file in which no token spans a space; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names. Null and empty texts
    are ``end_id`` alone. Repeated rows are packed each, also with a null id. Other
    columns are ignored; an empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return own.mapInArrow(_pack(model, end_id), SCHEMA)
