"""The raw zone: landed envelopes, the load ledger and the incoming-file listing.

Tables are Parquet datasets named ``raw_matches``, ``raw_players``,
``raw_teams``, ``raw_deliveries``, ``ingestion_metadata`` and
``landing_files`` inside one folder. A missing optional table reads as
``None``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.schemas import ENVELOPE, LANDING, LEDGER
from crease.session import path_exists

RAW_TABLES = {
    "matches": "raw_matches",
    "players": "raw_players",
    "teams": "raw_teams",
    "deliveries": "raw_deliveries",
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of a named table in a folder: ``name.parquet`` if present, else ``name``."""
    base = folder.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, folder, name))


def _optional(spark: SparkSession, folder: str, name: str, schema) -> DataFrame | None:
    if not path_exists(spark, table_path(spark, folder, name)):
        return None
    return read_table(spark, folder, name, schema)


@dataclass(frozen=True)
class RawZone:
    """Landed raw tables, as DataFrames with the declared envelope schema."""

    matches: DataFrame
    players: DataFrame
    teams: DataFrame
    deliveries: DataFrame | None = None
    ledger: DataFrame | None = None
    landing: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RawZone:
        return cls(
            matches=read_table(spark, folder, "raw_matches", ENVELOPE),
            players=read_table(spark, folder, "raw_players", ENVELOPE),
            teams=read_table(spark, folder, "raw_teams", ENVELOPE),
            deliveries=_optional(spark, folder, "raw_deliveries", ENVELOPE),
            ledger=_optional(spark, folder, "ingestion_metadata", LEDGER),
            landing=_optional(spark, folder, "landing_files", LANDING),
        )

    def table(self, dataset: str) -> DataFrame | None:
        return getattr(self, dataset)


def committed_raw_records(raw: RawZone) -> DataFrame:
    """Raw rows that modelling may see after a crash.

    Only rows of files with a ``LOADED`` ledger entry count, and of a hash
    landed more than once only the rows of its latest landing. The latest
    landing per hash is a small per-file aggregate, so the join back to the
    raw rows is planned by AQE (broadcast when small, skew-split otherwise)
    and no hash's rows are ever gathered into one task.
    """
    loaded = raw.ledger.where(F.col("load_status") == "LOADED").select("file_hash").distinct()
    parts = []
    for dataset in RAW_TABLES:
        df = raw.table(dataset)
        if df is None:
            continue
        parts.append(df.select(F.lit(dataset).alias("dataset"), *ENVELOPE.fieldNames()))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.join(loaded, "file_hash", "left_semi")
    latest = rows.groupBy("dataset", "file_hash").agg(F.max("loaded_at").alias("loaded_at"))
    return rows.join(latest, ["dataset", "file_hash", "loaded_at"], "left_semi").select(
        "dataset", "record_id", "source_file", "file_hash", "raw_payload", "loaded_at"
    )
