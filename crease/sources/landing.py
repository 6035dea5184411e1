"""File intake: catalogue, validate, deduplicate by content hash, decode and land.

Input is a listing of incoming files with columns ``path``,
``modified_at``, ``length`` and ``content`` (the shape of Spark's
``binaryFile`` source). Each download run is one folder. Hashing, routing,
deduplication, validation verdicts and the ledger are Spark expressions and
joins; only the decoding of a file into rows runs as Python, once a landing
(:mod:`crease.sources.decoding`).

Loads are all-or-nothing per run and crash-safe: raw rows are written with
dynamic partition overwrite keyed by file hash, the ledger is appended
last, and readers only see rows whose hash has a ledger entry
(:func:`crease.sources.raw.committed_raw_records`), so a rerun after a crash
rewrites the same partitions and lands every file exactly once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crease.functions.ranking import keep_first
from crease.functions.schemas import ENVELOPE, LEDGER
from crease.session import path_exists, remove_own
from crease.sources import decoding
from crease.sources.raw import RAW_TABLES, RawZone

# Datasets recognised from a file's stem, in matching order.
DATASETS = ("matches", "deliveries", "players", "teams")

# The download manifest that sits next to the data files and is never loaded.
MANIFEST_NAME = "ingestion_metadata.json"

# Landed raw rows with their dataset partition column.
LANDED = StructType(ENVELOPE.fields + [StructField("dataset", StringType())])

# Columns each dataset's files must carry before they may load.
DEFAULT_REQUIRED = {"matches": ["meta", "info", "innings"], "players": ["id", "name"]}


def route_dataset(stem: Column) -> Column:
    """Dataset of a file: lower-cased stem equal to a dataset name or starting with ``name_``."""
    s = F.lower(stem)
    out = F.lit(None).cast("string")
    for d in reversed(DATASETS):
        out = F.when((s == d) | s.startswith(d + "_"), F.lit(d)).otherwise(out)
    return out


def describe_files(listing: DataFrame) -> DataFrame:
    """Adds folder (the download run), file name, stem, dataset and SHA-256 to a listing."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    stem = F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")
    return listing.select(
        "path", "modified_at", "length", "content",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        name.alias("file_name"),
        stem.alias("stem"),
        route_dataset(stem).alias("dataset"),
        F.sha2("content", 256).alias("file_hash"),
    )


def data_files(listing: DataFrame) -> DataFrame:
    """Described files without the download manifest."""
    return describe_files(listing).where(F.col("file_name") != MANIFEST_NAME)


# ---- per-file decoding on executors ---------------------------------------

# Decoded rows are yielded in chunks so a large archive never sits in one batch.
_CHUNK = 2000


def _decoded(read, columns: list[str]):
    """A ``mapInPandas`` function that adds the rows of ``read(name, content)`` to each file's other columns."""

    def run(batches):
        for files in batches:
            kept = [c for c in files.columns if c != "content"]
            rows: list[tuple] = []
            for name, content, *own in zip(files["file_name"], files["content"], *(files[c] for c in kept)):
                for row in read(name, bytes(content)):
                    rows.append((*own, *row))
                    if len(rows) == _CHUNK:
                        yield pd.DataFrame(rows, columns=[*kept, *columns])
                        rows = []
            yield pd.DataFrame(rows, columns=[*kept, *columns])

    return run


def _archive_records(name: str, content: bytes):
    """Canonical payload per archive member, null for a damaged one; nothing for a broken archive."""
    try:
        for part in decoding.parts(name, content):
            yield part.record_id, None if part.fault else decoding.as_json(part.value, canonical=True)
    except decoding.FAULTS:
        return


# ---- queries ----------------------------------------------------------------

def file_catalog(listing: DataFrame) -> DataFrame:
    """Manifest of every regular file: dataset, SHA-256, size and record count."""
    files = data_files(listing)
    listed = files.select("path", "file_name", "dataset", "file_hash", F.col("length").alias("size"), "content")
    counted = listed.mapInPandas(
        _decoded(lambda name, content: [(str(decoding.count(name, content)),)], ["record_count"]),
        "path string, file_name string, dataset string, file_hash string, size long, record_count string",
    )
    return counted.withColumn("record_count", F.expr("try_cast(record_count as bigint)"))


def unloaded_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files still to load: hash not in the ledger and first of its folder with that hash."""
    files = data_files(listing).select("path", "folder", "file_hash", "dataset")
    new = files.join(ledger.select("file_hash").distinct(), "file_hash", "left_anti")
    first = Window.partitionBy("folder", "file_hash").orderBy("path")
    return new.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).select(
        "path", "file_hash", "dataset"
    )


def read_zip_records(listing: DataFrame) -> DataFrame:
    """One row per ``*.json`` member of every readable ZIP, with its canonical payload."""
    zips = describe_files(listing).where(F.lower("file_name").endswith(".zip"))
    found = zips.select("path", "file_name", "content").mapInPandas(
        _decoded(_archive_records, ["record_id", "payload"]), "path string, file_name string, record_id string, payload string"
    )
    return found.drop("file_name")


def check_presence(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """(path, error) for expected files that are missing or empty.

    ``expected`` holds a ``path`` column, for example the files a download
    run promised; a listing alone cannot know what is missing.
    """
    found = listing.select("path", "length")
    joined = expected.select("path").join(found, "path", "left")
    return joined.where(F.col("length").isNull() | (F.col("length") == 0)).select(
        "path",
        F.when(F.col("length").isNull(), "file does not exist").otherwise("file is empty").alias("error"),
    )


def decoded_files(listing: DataFrame) -> DataFrame:
    """The rows of every data file (:class:`crease.sources.decoding.Row`), each file decoded once.

    Files are dealt to tasks by path, however the listing is stored.
    """
    files = data_files(listing).select("path", "file_hash", "file_name", "content", F.coalesce("dataset", "stem").alias("subject"))
    return keep_first(files, ["path", "file_hash"], [F.col("subject")]).mapInPandas(
        _decoded(decoding.rows, list(decoding.Row._fields)),
        "path string, file_hash string, file_name string, subject string, "
        "record_id string, payload string, columns array<string>, digest binary, error string",
    )


def file_errors(decoded: DataFrame, required: dict[str, list[str]] | None = None) -> DataFrame:
    """Every (path, error) of decoded files.

    Rows are first grouped by content, so even one huge file is judged by many tasks.
    """
    needed = F.from_json(F.lit(json.dumps(DEFAULT_REQUIRED if required is None else required)), "map<string,array<string>>")
    wanted = F.coalesce(needed[F.col("subject")], F.array().cast("array<string>"))
    file = ["path", "file_hash", "subject"]
    contents = decoded.groupBy(*file, "digest").agg(
        F.count("digest").alias("copies"),
        F.array_distinct(F.flatten(F.collect_set(F.array_intersect(wanted, F.col("columns"))))).alias("present"),
        F.min("error").alias("error"),
    )
    judged = contents.groupBy(*file).agg(
        F.max("copies").alias("copies"), F.flatten(F.collect_set("present")).alias("present"), F.min("error").alias("error")
    )
    missing = F.array_sort(F.array_except(wanted, F.col("present")))
    quoted = F.array_join(F.transform(missing, lambda c: F.concat(F.lit("'"), c, F.lit("'"))), ", ")
    faults = F.array_compact(F.array(
        F.when(F.col("copies") == 0, "data is empty"),
        F.when(F.size(missing) > 0, F.concat(F.lit("missing required columns: ["), quoted, F.lit("]"))),
        F.when(F.col("copies") > 1, "completely duplicate records found"),
    ))
    return judged.select("path", F.explode(F.when(F.col("error").isNull(), faults).otherwise(F.array("error"))).alias("error"))


def validate_raw_zone(listing: DataFrame, required: dict[str, list[str]] | None = None) -> DataFrame:
    """Every (path, error) of the incoming files; valid files give no row.

    Checks, in order: empty file (stops), unreadable (stops), no rows,
    missing required columns (looked up by dataset, else by stem), and two
    identical rows in one file.
    """
    return file_errors(decoded_files(listing).drop("payload"), required)


def loadable_files(
    listing: DataFrame,
    known_hashes: DataFrame,
    required: dict[str, list[str]] | None = None,
    arrival_order: bool = False,
    expected: DataFrame | None = None,
    decoded: DataFrame | None = None,
) -> DataFrame:
    """Files a landing run would load, without their content, with the run gate applied.

    A run (folder) lands nothing if any of its files fails validation, if a file of
    ``expected`` is absent from it, or if a file it would load maps to no dataset. Of the remaining files, those whose
    hash is unknown and not seen earlier load; "earlier" is path order for a
    batch run and arrival order (``modified_at``, then path) for a stream.
    ``decoded`` are the listing's :func:`decoded_files`, if they have been written already.
    """
    order = [F.col("modified_at").asc_nulls_last(), F.col("path")] if arrival_order else [F.col("path")]
    files = data_files(listing).drop("content")
    errors = validate_raw_zone(listing, required) if decoded is None else file_errors(decoded, required)
    if expected is not None:
        errors = errors.unionByName(check_presence(expected, listing))
    faulty = errors.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")).distinct()
    sound = files.join(faulty, "folder", "left_anti").join(known_hashes, "file_hash", "left_anti")
    # A nameless file doesn't block its run if an earlier run lands the same bytes. Whether
    # that run lands depends on still earlier ones only, so the set of landing runs grows
    # until it is settled.
    facts = sound.select("folder", "file_hash", F.col("dataset").isNull().alias("nameless")).distinct()
    nameless = facts.where("nameless").select("folder", "file_hash")
    blocked = nameless.select("folder").distinct()
    waiting = blocked.count()
    while waiting:
        landing = facts.join(blocked, "folder", "left_anti").select("file_hash", F.col("folder").alias("earlier"))
        excused = nameless.join(landing, "file_hash").where("earlier < folder").select("folder", "file_hash").distinct()
        blocked = nameless.join(excused, ["folder", "file_hash"], "left_anti").select("folder").distinct()
        left = blocked.count()
        if left == waiting:
            break
        waiting = left
    first = Window.partitionBy("file_hash").orderBy(*order)
    passing = sound.join(blocked, "folder", "left_anti")
    return passing.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def _known(spark: SparkSession, ledger: DataFrame, zone: str) -> DataFrame:
    known = ledger.where(F.col("load_status") == "LOADED").select("file_hash")
    zl = f"{zone.rstrip('/')}/ingestion_metadata"
    if path_exists(spark, zl):
        known = known.unionByName(spark.read.schema(LEDGER).parquet(zl).select("file_hash"))
    return known.distinct()


def land_raw_files(
    spark: SparkSession,
    listing: DataFrame,
    ledger: DataFrame,
    zone: str,
    loaded_at: dt.datetime | None = None,
    required: dict[str, list[str]] | None = None,
    arrival_order: bool = False,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Lands every loadable file into ``zone`` and returns this run's new ledger rows.

    Each file has its own ``loaded_at``, in path order from ``loaded_at`` on. Raw rows go to ``zone/raw/dataset=<d>/file_hash=<h>`` (dynamic partition
    overwrite, so a repeated landing of a file replaces its rows), then the
    ledger rows are appended to ``zone/ingestion_metadata``.
    """
    zone = zone.rstrip("/")
    at = loaded_at or dt.datetime.now(dt.timezone.utc)
    # Files are decoded once, and the loadable set is settled once: the gate, the raw rows, the
    # ledger counts and the returned rows all read these two written tables.
    staging = f"{zone}/_staging/{at.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    decoded_files(listing).write.parquet(f"{staging}/rows")
    decoded = spark.read.parquet(f"{staging}/rows")
    loadable_files(listing, _known(spark, ledger, zone), required, arrival_order, expected, decoded).select(
        "path", "file_name", "file_hash", "dataset"
    ).write.parquet(f"{staging}/files")
    files = spark.read.parquet(f"{staging}/files")
    # Files load in path order, a microsecond apart; only their paths are sorted.
    place = F.row_number().over(Window.orderBy("path")) - 1
    times = files.select("file_hash", F.timestamp_micros(F.unix_micros(F.lit(at).cast("timestamp")) + place).alias("loaded_at"))
    records = decoded.where(F.col("payload").isNotNull()).select("path", "file_hash", "record_id", "payload").join(files, ["path", "file_hash"])
    envelope = records.join(times, "file_hash").select(
        "record_id", F.col("file_name").alias("source_file"), "file_hash",
        F.col("payload").alias("raw_payload"), "loaded_at", "dataset",
    )
    (envelope.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset", "file_hash").parquet(f"{zone}/raw"))
    landed = spark.read.schema(LANDED).parquet(f"{zone}/raw").join(times, ["file_hash", "loaded_at"], "left_semi")
    counts = landed.groupBy("file_hash", "dataset", "loaded_at").agg(F.count(F.lit(1)).alias("record_count"))
    ledger_rows = files.select("file_hash", F.col("file_name").alias("source_file")).join(counts, "file_hash").select(
        "file_hash", F.col("dataset").alias("dataset_name"), "source_file",
        F.lit(None).cast("string").alias("source_url"), "record_count",
        "loaded_at", F.lit("LOADED").alias("load_status"),
    )
    ledger_rows.write.mode("append").parquet(f"{zone}/ingestion_metadata")
    until = at + dt.timedelta(microseconds=files.count())
    remove_own(spark, staging)
    written = spark.read.schema(LEDGER).parquet(f"{zone}/ingestion_metadata")
    return written.where((F.col("loaded_at") >= F.lit(at)) & (F.col("loaded_at") < F.lit(until))).select(
        "file_hash", "dataset_name", "source_file", "record_count", "load_status"
    )


def landed_zone(spark: SparkSession, zone: str) -> RawZone:
    """The committed raw tables and the ledger of a zone written by :func:`land_raw_files`.

    Only rows of files with a ``LOADED`` ledger row are visible, and of a file
    landed more than once only its latest landing, so rows of an interrupted
    load never reach modelling.
    """
    zone = zone.rstrip("/")
    raw = spark.read.schema(LANDED).parquet(f"{zone}/raw")
    ledger = spark.read.schema(LEDGER).parquet(f"{zone}/ingestion_metadata")
    loaded = ledger.where(F.col("load_status") == "LOADED").select("file_hash").distinct()
    rows = raw.join(loaded, "file_hash", "left_semi")
    latest = rows.groupBy("dataset", "file_hash").agg(F.max("loaded_at").alias("loaded_at"))
    rows = rows.join(latest, ["dataset", "file_hash", "loaded_at"], "left_semi")
    tables = {d: rows.where(F.col("dataset") == d).select(*ENVELOPE.fieldNames()) for d in RAW_TABLES}
    return RawZone(
        matches=tables["matches"], players=tables["players"], teams=tables["teams"],
        deliveries=tables["deliveries"], ledger=ledger,
    )
