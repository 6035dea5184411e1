"""File-arrival intake as a Structured Streaming query.

Incoming files (rows of a landing listing) are picked up as they appear.
They are kept in the zone until the input is exhausted, then landed with
:func:`crease.sources.landing.land_raw_files` in arrival order. A download
folder is therefore judged whole, however the stream cuts it into batches.
A file is landed once by content hash: same bytes under a new name are
skipped, new bytes under an old name are landed. The ledger in the zone is
the memory of landed hashes, so a restart lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.functions.schemas import LEDGER
from crease.session import path_exists
from crease.sources.landing import land_raw_files


def stream_ledger_intake(
    spark: SparkSession, listing_stream: DataFrame, ledger: DataFrame, zone: str, checkpoint: str
) -> DataFrame:
    """Lands every arriving file into ``zone`` until the input is exhausted; returns the zone's ledger rows."""
    zone = zone.rstrip("/")

    arrived = f"{zone}/_arrived"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")  # a repeated batch replaces itself

    q = (
        listing_stream.writeStream.foreachBatch(keep)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if path_exists(spark, arrived):
        land_raw_files(spark, spark.read.parquet(arrived).drop("batch"), ledger, zone, arrival_order=True)
    path = f"{zone}/ingestion_metadata"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_hash string, dataset_name string, source_file string, record_count bigint, load_status string")
    return spark.read.schema(LEDGER).parquet(path).select(
        "file_hash", "dataset_name", "source_file", "record_count", "load_status"
    )
