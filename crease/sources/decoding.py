"""Decoding of one downloaded file into rows, in one pass.

A file is a stream of parts: the members of an archive, the elements of a JSON array, the
rows of a table. Each becomes a row with the record to load and what a check compares;
judging a file is left to Spark, which groups these rows. A part that can't be decoded carries
its fault, so damage in one archive member neither hides the others nor ends the job.
"""

from __future__ import annotations

import hashlib
import io
import json
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import PurePosixPath
from typing import Any, NamedTuple

import pandas as pd

#: Whatever broken, encrypted or foreign bytes raise in the decoders.
FAULTS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError)

#: Keys under which a JSON object may hold its records, in order of preference.
LIST_KEYS = ("data", "records", "matches", "deliveries", "players", "teams")


class Part(NamedTuple):
    record_id: str
    value: Any
    fault: str | None = None


def _decoded(record_id: str, read: Callable[[], bytes]) -> Part:
    try:
        return Part(record_id, json.loads(read().decode()))
    except FAULTS as fault:
        return Part(record_id, None, f"{record_id}: {fault}")


def _archive(content: bytes) -> Iterator[Part]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if member.filename.lower().endswith(".json"):
                yield _decoded(member.filename, lambda: archive.read(member))


def _json(content: bytes) -> Iterator[Part]:
    whole = json.loads(content.decode())
    yield from (Part(str(k), v) for k, v in enumerate(whole if isinstance(whole, list) else [whole]))


def _table(content: bytes) -> Iterator[Part]:
    rows = pd.read_csv(io.BytesIO(content)).astype(object)
    yield from (Part(str(k), dict(zip(rows.columns, row))) for k, row in enumerate(rows.itertuples(index=False, name=None)))


_READERS = {".zip": _archive, ".json": _json, ".csv": _table}


def parts(name: str, content: bytes) -> Iterator[Part]:
    """The parts of a file, decoded by its suffix; raises one of ``FAULTS`` if it has no parts to give."""
    kind = PurePosixPath(name).suffix.lower()
    if kind not in _READERS:
        raise ValueError(f"no reader for files like {name}")
    return _READERS[kind](content)


def as_json(value: Any, canonical: bool = False) -> str:
    """JSON text; canonical text has sorted keys and no insignificant white space."""
    if canonical:
        return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, default=lambda v: v.item())
    return json.dumps(value, default=lambda v: v.item())


def count(name: str, content: bytes) -> int | None:
    """Number of records a file lists; null for one that can't be decoded."""
    try:
        found = list(parts(name, content))
    except FAULTS:
        return None
    only = found[0].value if _is_object(name, content) else None
    if isinstance(only, dict):
        return next((len(only[k]) for k in LIST_KEYS if isinstance(only.get(k), list)), 1)
    return len(found)


def _leaves(value: Any, path: tuple[str, ...] = ()) -> Iterator[str]:
    if isinstance(value, dict) and (value or not path):
        for key, inner in value.items():
            yield from _leaves(inner, (*path, key))
    elif path:
        yield ".".join(path)


def _is_object(name: str, content: bytes) -> bool:
    """Whether a file is one JSON object, which may hold its records in a list."""
    return name.lower().endswith(".json") and not content.lstrip().startswith(b"[")


class Row(NamedTuple):
    """A record to load (with a payload), a row to check (with a digest), or mostly both."""

    record_id: str | None = None
    payload: str | None = None
    columns: list[str] = []
    digest: bytes | None = None
    error: str | None = None


def _row(value: Any, columns: Iterable[str], record_id: str | None = None, payload: str | None = None) -> Row:
    digest = hashlib.blake2b(as_json(value, canonical=True).encode(), digest_size=16).digest()
    return Row(record_id, payload, list(dict.fromkeys(columns)), digest)


def _rows(name: str, content: bytes) -> Iterator[Row]:
    kind, found = PurePosixPath(name).suffix.lower(), False
    for part in parts(name, content):
        found, value = True, part.value
        if part.fault or kind == ".zip" and not isinstance(value, dict):
            raise ValueError(part.fault or f"{part.record_id} is no JSON object")
        if kind == ".zip":
            yield _row([part.record_id, value], ("file_name", *value), part.record_id, as_json(value))
        elif isinstance(value, dict) and isinstance(value.get("data"), list) and _is_object(name, content):
            yield Row(part.record_id, as_json(value))
            yield from (_row(inner, _leaves(inner)) for inner in value["data"])
        else:
            yield _row(value, value if kind == ".csv" else _leaves(value), part.record_id, as_json(value))
    if not found and kind == ".zip":
        raise ValueError("the archive has no JSON member")
    if not found and kind == ".csv":
        yield Row(columns=list(pd.read_csv(io.BytesIO(content), nrows=0).columns))


def rows(name: str, content: bytes) -> Iterator[Row]:
    """Everything that loading and checking need of a file; the last row tells why the rest can't be read.

    One JSON object with a ``data`` list loads as one record and is checked by the list's elements.
    """
    try:
        if content:
            yield from _rows(name, content)
        yield Row(error=None if content else "file is empty")
    except FAULTS as fault:
        yield Row(error=f"unable to read data: {fault}")
