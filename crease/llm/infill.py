"""Fill-in-the-middle texts: the middle of a document moves to its end, behind marks.

Documents are cut into prefix, middle and suffix. Each part is sent in pieces of whole
words, keyed by the document and the piece's place in the output, so that sorting within
partitions assembles the output texts, however long they are. A second sort within the
same partitions puts the pieces back as they were, to prove that nothing is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What announces each part in the output.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: Order of the parts in the output.
FORMS = {"plain": ("prefix",), "psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
IN_TEXT = {"prefix": 0, "middle": 1, "suffix": 2}
#: Most bytes in a piece, and bytes searched for words at once.
PIECE, SEARCHED = 1 << 16, 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where the units of a text's bytes end: a word with the white space before it, or white space at the end."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(text), SEARCHED):
        space = _SPACE[text[at : at + SEARCHED + 1]]
        found.append(np.flatnonzero(~space[:-1] & space[1:]) + at + 1)
    ends = np.concatenate(found)
    return ends if not len(text) or len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def characters(text: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return sum(int(np.count_nonzero((text[at : at + SEARCHED] & 0xC0) != 0x80)) for at in range(0, len(text), SEARCHED))


def pieces_of(ends: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``PIECE`` bytes, which hold whole units unless a unit is longer."""
    while begin < end:
        stop = end
        if end - begin > PIECE:
            last = int(np.searchsorted(ends, begin + PIECE, "right")) - 1
            stop = int(ends[last]) if last >= 0 and ends[last] > begin else begin + PIECE
        yield begin, stop
        begin = stop


_DRAWN = ("first", "second", "whether", "which")
_PIECES = "home long, row long, position long, doc_id long, n long, form string, prefix_chars long, middle_chars long, piece binary"


def _cut(rate: int, suffix_first: int):
    marks = tuple(MARKS.values())

    def parts(text: bytes, first: int, second: int, whether: int, which: int):
        data = np.frombuffer(text, np.uint8)
        ends = unit_ends(data)
        n = len(ends)
        if not n or whether % 100 >= rate or any(m in text for m in marks):
            return ends, n, "plain", None, None, {"prefix": (0, len(text))}
        low, high = sorted((first % (n + 1), second % (n + 1)))
        a, b = (int(ends[k - 1]) if k else 0 for k in (low, high))
        form = "spm" if which % 100 < suffix_first else "psm"
        return ends, n, form, characters(data[:a]), characters(data[a:b]), {"prefix": (0, a), "middle": (a, b), "suffix": (b, len(text))}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        names = [c.split()[0] for c in _PIECES.split(", ")]
        kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in _PIECES.split(", ")]
        for batch in batches:
            rows, size = [], 0
            for home, doc, text, *drawn in zip(*(batch.column(k) if k == 2 else batch.column(k).to_pylist() for k in range(7))):
                whole = text.as_buffer().to_pybytes() if text.is_valid else b""
                ends, n, form, prefix, middle, where = parts(whole, *drawn)
                rows.append((home, row, 0, doc, n, form, prefix, middle, None))
                position = 1
                for part in FORMS[form]:
                    found = [whole[a:b] for a, b in pieces_of(ends, *where[part])]
                    for piece in found if form == "plain" else [MARKS[part], *found]:
                        rows.append((home, row, position, None, None, None, None, None, piece))
                        position += 1
                        size += len(piece)
                        if size > SEARCHED:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                            rows, size = [], 0
                row += 1
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    return run


def infill_pieces(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The output texts, in pieces: a row per document, then its pieces by ``position``.

    ``rate`` percent of the documents are rearranged, of these ``suffix_first`` percent as
    suffix, prefix, middle (``spm``), the others as prefix, suffix, middle (``psm``). Both
    choices and the two cuts, which fall between units, come from a hash of ``seed`` and the
    id. Empty texts and texts that hold a mark stay ``plain``. ``row`` tells documents apart,
    also repeated ones; the row at position 0 has their facts. All pieces of a document lie
    together in one partition, in order. Null texts are empty; other columns are ignored.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    drawn = own.select(
        F.xxhash64("doc_id", "text").alias("home"),
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        *[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(name) for k, name in enumerate(_DRAWN)],
    )
    return drawn.mapInArrow(_cut(rate, suffix_first), _PIECES).repartition("home").sortWithinPartitions("row", "position")


_RESTORED = "row long, place long, position long, doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, piece binary"


def _restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes each output as it passes, and finds every piece's place in the text from form and marks alone."""
    names = [c.split()[0] for c in _RESTORED.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in _RESTORED.split(", ")]
    part_of = {mark: IN_TEXT[part] for part, mark in MARKS.items()}
    facts, digest, place = None, None, 0

    def closed() -> tuple:
        return (facts[0], -1, 0, *facts[1:], digest.hexdigest(), None)

    for batch in batches:
        rows = []
        facts_of = [batch.column(name).to_pylist() for name in ("row", "doc_id", "n", "form", "prefix_chars", "middle_chars")]
        for position, piece, *own in zip(batch.column("position").to_pylist(), batch.column("piece").to_pylist(), *facts_of):
            if position == 0:
                if facts is not None:
                    rows.append(closed())
                facts, digest, place = own, hashlib.sha256(), 0
                continue
            digest.update(piece)
            if facts[3] != "plain" and piece in part_of:
                place = part_of[piece]
            else:
                rows.append((facts[0], place, position, None, None, None, None, None, None, piece))
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
    if facts is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(closed(), kinds)], names)


_REPORT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _REPORT.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in _REPORT.split(", ")]
    facts, digest = None, None
    for batch in batches:
        rows = []
        facts_of = [batch.column(name).to_pylist() for name in names[:-1]]
        for place, piece, *own in zip(batch.column("place").to_pylist(), batch.column("piece"), *facts_of):
            if place < 0:
                if facts is not None:
                    rows.append((*facts, digest.hexdigest()))
                facts, digest = own, hashlib.sha256()
            else:
                digest.update(piece.as_buffer())
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
    if facts is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip((*facts, digest.hexdigest()), kinds)], names)


def infill_report(pieces: DataFrame) -> DataFrame:
    """Per document of ``infill_pieces``: its units ``n``, its form, the code points of prefix and
    middle (null if plain), and the digests of the output and of the text restored from it."""
    restored = pieces.mapInArrow(_restore, _RESTORED).sortWithinPartitions("row", "place", "position")
    return restored.mapInArrow(_report, _REPORT)
