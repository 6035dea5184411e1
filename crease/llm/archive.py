"""Web archives (WARC): writing, reading back, and capture histories in URL order.

Records are written by Spark's text writer, whose line separator is the blank line
that ends a record, so archives go to any file system that Spark reaches. A payload
that another record holds already is written as a revisit of it.

Reading gives one index run per archive, sorted by URL key and capture time, and writes
the runs to the shared folder. They are cut at common key ranges, as many as it takes for a
range to hold a bounded number of captures, and each range's runs are merged through a
loser tree. Together the ranges are one index of all captures in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from math import ceil
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.storage import saved

#: Shorter payloads are written again rather than referred to.
LEAST_REVISITED = 1000
#: Bounds of one archive file, which is read back whole. Payloads above their share of its bytes get files of their own.
RECORDS_PER_FILE, BYTES_PER_FILE = 5000, 1 << 30
#: Captures that one task merges, about.
CAPTURES_IN_A_RANGE = 50_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def payloads(pages: DataFrame, least: int) -> DataFrame:
    """``page_id``, ``digest`` and ``bytes`` of payloads of at least ``least`` bytes."""
    return saved(pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes")).where(F.col("bytes") >= least), "payloads")


def first_holders(own: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a later page holds too."""
    held = own.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other")).where("other < refers_to")
    held = saved(held.select("digest", "refers_to"), "repeated-payloads")
    return saved(own.join(held, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, captured_at: str, least: int = LEAST_REVISITED) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``, maybe ``captured_at``) as WARC 1.1 files into ``folder``.

    Every row becomes a record, repeated rows too; a null payload is an empty one, and a null URL
    is left out. Other columns are ignored. An empty table gives archives without records.
    """
    time = F.coalesce("captured_at", F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    own = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), time.alias("time"))
    long = payloads(own, least)
    rows = own.withColumn("digest", F.sha1("html")).join(first_holders(long), ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"), F.lit("\r\n"),
        _header("WARC-Record-ID", _record_name(F.col("page_id"))),
        _header("WARC-Target-URI", F.replace(F.url_encode("url"), F.lit("+"), F.lit("%20"))),
        _header("WARC-Date", F.col("time")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("Payload-Length", F.octet_length("html").cast("string")),
        _header("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        _header("WARC-Refers-To", _record_name(F.col("refers_to"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    share, size = BYTES_PER_FILE // RECORDS_PER_FILE, F.coalesce(F.octet_length("html"), F.lit(0))
    longest = long.agg(F.max("bytes")).first()[0] or 0
    parts = [(rows, RECORDS_PER_FILE)]
    if longest > share:
        parts = [(rows.where(size <= share), RECORDS_PER_FILE), (rows.where(size > share), max(1, BYTES_PER_FILE // longest))]
    for (part, most), mode in zip(parts, ("error", "append")):
        part.select(record.alias("value")).write.mode(mode).options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=most).text(folder)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the last to the first, then the rest, A-Z lower-cased."""
    rest = (url or "").partition("://")[2].partition("#")[0]
    ends = [k for k in map(rest.find, "/?") if k >= 0]
    cut = min(ends, default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + (rest[cut:] or "/").lower()


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) :
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(headers[name].strip("<>").rpartition(":")[2]) if name in headers else None
    url = unquote(headers["warc-target-uri"]) if "warc-target-uri" in headers else None
    payload = block.partition(b"\r\n\r\n")[2]
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if headers["warc-type"] == "revisit":
        size, digest = int(headers["payload-length"]), headers["warc-payload-digest"].partition(":")[2]
    return url_key(url), headers.get("warc-date", ""), number("warc-record-id"), url, size, digest, headers["warc-type"], number("warc-refers-to")


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _index_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*_index_schema(), ("run", pa.string()), ("place", pa.int64())])
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                run = sorted((_capture(*r) for r in records(stream)), key=_order)
            columns = [*zip(*run)] or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*columns, [path] * len(run), range(len(run))], schema)], schema=schema)


def _index_schema() -> list[tuple[str, pa.DataType]]:
    return [(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in INDEX.split(", ")]


def merged(runs: list[list], key=lambda x: x) -> Iterator:
    """All items of the sorted ``runs`` in order, by a loser tree: one comparison a level and item.

    Node ``n`` keeps the run that lost there; the leaves are nodes ``k`` to ``2 k - 1``.
    """
    k = len(runs)
    streams = [iter(r) for r in runs]
    end = object()
    heads = [next(s, end) for s in streams]
    keys = [None if h is end else key(h) for h in heads]
    beats = lambda a, b: heads[b] is end or heads[a] is not end and (keys[a], a) <= (keys[b], b)
    losers, winners = [0] * k, [0] * k + list(range(k))
    for n in range(k - 1, 0, -1):
        a, b = winners[2 * n], winners[2 * n + 1]
        winners[n], losers[n] = (a, b) if beats(a, b) else (b, a)
    top = winners[1] if k else 0
    while k and heads[top] is not end:
        yield heads[top]
        heads[top] = next(streams[top], end)
        keys[top] = None if heads[top] is end else key(heads[top])
        n = (top + k) // 2
        while n:
            if not beats(top, losers[n]):
                top, losers[n] = losers[n], top
            n //= 2


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_index_schema())
    runs: dict[str, list] = {}
    for batch in batches:
        for *capture, run, place in zip(*[c.to_pylist() for c in batch.columns]):
            runs.setdefault(run, []).append((place, tuple(capture)))
    parts = [[c for _, c in sorted(r, key=lambda x: x[0])] for _, r in sorted(runs.items())]  # a shuffle may reorder a run
    held = []
    for capture in merged(parts, _order):
        held.append(capture)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, in order of URL key, capture time and page.

    ``url_key``, ``captured_at``, ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``
    (hex SHA-1 of the full payload), ``record_type`` (response or revisit) and ``refers_to``
    (the page whose record holds a revisit's payload). Partition by partition the rows are
    in global order. A page without a URL sorts first; one with an empty payload has 0 bytes.
    Repeated records give a row each; archives without records give none.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = saved(files.mapInArrow(_index_runs, INDEX + ", run string, place long"), "index-runs")
    ranges = max(1, ceil(runs.count() / CAPTURES_IN_A_RANGE))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(_merge_range, INDEX)
