"""Checks of what was landed: the ledger against the raw rows, load health by day, and the flat ball feed against the documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.quality import freshness_status
from crease.operators.revisions import canonical_payload_hash
from crease.operators.staging import current_documents, raw_delivery_feed, stg_deliveries
from crease.sources.raw import RAW_TABLES, RawZone


def raw_loads(raw: RawZone) -> DataFrame:
    """Rows of every load, which is a file landed at one time: ``dataset_name``, ``file_hash``, ``loaded_at``, ``rows``.

    No payload is read.
    """
    parts = [
        raw.table(name).groupBy("file_hash", "loaded_at").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset_name"), "*")
        for name in RAW_TABLES
        if raw.table(name) is not None
    ]
    return reduce(DataFrame.unionByName, parts)


def load_audit(raw: RawZone) -> DataFrame:
    """Every file of the ledger or of a raw table: records promised, attempts, rows of the last attempt, and a verdict.

    ``unfinished`` has no completed ledger row, ``missing`` no rows although some were
    promised, ``mismatch`` another number of rows than promised; all others are ``complete``.
    """
    keys = ["dataset_name", "file_hash"]
    landed = raw_loads(raw).groupBy(*keys).agg(F.count(F.lit(1)).alias("load_attempts"), F.max_by("rows", "loaded_at").alias("raw_rows"))
    loaded = F.col("load_status") == "LOADED"
    ledger = raw.ledger.groupBy(*keys).agg(F.max(F.when(loaded, F.col("record_count"))).alias("ledger_records"), F.max(loaded).alias("loaded"))
    status = (
        F.when(~F.coalesce("loaded", F.lit(False)), "unfinished")
        .when((F.col("ledger_records") > 0) & (F.col("raw_rows") == 0), "missing")
        .when(~F.col("ledger_records").eqNullSafe(F.col("raw_rows")), "mismatch")
        .otherwise("complete")
    )
    zero = F.lit(0).cast("bigint")
    both = ledger.join(landed, keys, "full").withColumns({c: F.coalesce(c, zero) for c in ("load_attempts", "raw_rows")})
    return both.select(*keys, "ledger_records", "load_attempts", "raw_rows", status.alias("status"))


DAY = 86_400_000_000  # microseconds


def _day(at: str) -> Column:
    """Number of the UTC day, whatever the session's time zone."""
    return F.floor(F.unix_micros(at) / F.lit(DAY)).cast("int")


def _first_days(rows: DataFrame) -> DataFrame:
    """Per day, how many payloads came that had never come before. A bare ``NaN`` is a value like any other."""
    marked = F.regexp_replace("raw_payload", r"(?<=[:,\[\s])NaN(?=\s*[,}\]])", '{"":"NaN"}')
    text = F.when(F.try_parse_json("raw_payload").isNull(), marked).otherwise(F.col("raw_payload"))
    hashed = rows.select(_day("loaded_at").alias("day"), text.alias("text")).select("day", canonical_payload_hash("text").alias("payload"))
    return hashed.where("day is not null").groupBy("payload").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("new_payloads"))


def load_health_by_day(raw: RawZone) -> DataFrame:
    """Per dataset and UTC day: loads, their rows and new payloads, how long they took, and how fresh the data was at midnight.

    Every day from the first to the last load of any dataset has a row. A ledger row
    completes the last load of its file that isn't later; a load without one is unfinished.
    """
    keys = ["dataset_name", "file_hash"]
    loads = raw_loads(raw).where("loaded_at is not null")
    ledger = raw.ledger.where("load_status = 'LOADED'").select(*keys, F.col("loaded_at").alias("finished_at")).distinct()
    completed = loads.join(ledger, keys).where("loaded_at <= finished_at").groupBy(*keys, "finished_at").agg(F.max("loaded_at").alias("loaded_at"))
    took = completed.groupBy(*keys, "loaded_at").agg((F.unix_micros(F.min("finished_at")) - F.unix_micros("loaded_at")).alias("micros"))
    daily = loads.join(took, [*keys, "loaded_at"], "left").groupBy("dataset_name", _day("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("rows").alias("raw_rows"), F.count_if(F.col("micros").isNull()).alias("unfinished_loads"),
        F.sum("micros").alias("load_micros"), F.max(F.unix_micros("loaded_at")).alias("newest"),
    )
    names = [name for name in RAW_TABLES if raw.table(name) is not None]
    new = reduce(DataFrame.unionByName, [_first_days(raw.table(name)).withColumn("dataset_name", F.lit(name)) for name in names])
    span = loads.agg(F.min(_day("loaded_at")).alias("first"), F.max(_day("loaded_at")).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.array(*map(F.lit, names))).alias("dataset_name"))

    so_far = Window.partitionBy("dataset_name").orderBy("day")  # one row a day
    age = (F.col("day") + 1).cast("bigint") * DAY - F.max("newest").over(so_far)
    found = days.join(daily, ["dataset_name", "day"], "left").join(new, ["dataset_name", "day"], "left").withColumn("age", age)
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return found.select(
        "dataset_name", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"),
        count("loads"), count("raw_rows"), count("new_payloads"), count("unfinished_loads"), "load_micros",
        F.floor(F.col("age") / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
        F.when(F.col("dataset_name") == "matches", freshness_status(F.col("age"))).alias("freshness"),
    )


def delivery_feed_reconciliation(raw: RawZone) -> DataFrame:
    """Balls, runs off the bat and extras of each innings in the flat ball feed and in the match documents.

    Where several files hold a match, the one loaded last counts. Innings are numbered from
    1, as in the feed. Only matches in the feed are compared; an innings that one side lacks
    has no balls there and null sums.
    """
    sums = {"bat_runs": ("runs_off_bat", "batter_runs"), "extras": ("extras", "extra_runs")}
    counts = lambda side: [F.count(F.lit(1)).alias("balls"), *[F.sum(c[side]).alias(name) for name, c in sums.items()]]
    files = raw.deliveries.groupBy("file_hash").agg(F.max("loaded_at").alias("file_loaded_at"))
    feed = raw_delivery_feed(raw.deliveries).where("match_id is not null and innings is not null")
    by_file = feed.groupBy("match_id", "innings", "file_hash").agg(*counts(0)).join(files, "file_hash")
    newest = by_file.groupBy("match_id").agg(F.min(F.struct(-F.unix_micros("file_loaded_at"), "file_hash"))["file_hash"].alias("file_hash"))
    ours = by_file.join(newest, ["match_id", "file_hash"], "left_semi").select("match_id", "innings", F.struct("balls", *sums).alias("feed"))

    # Only documents of matches in the feed are read for their balls.
    wanted = newest.select(F.concat("match_id", F.lit(".json")).alias("match_id"))
    balls = stg_deliveries(current_documents(raw.matches).join(wanted, "match_id", "left_semi"))
    theirs = balls.groupBy("match_id", "innings_number").agg(*counts(1)).select(
        F.regexp_replace("match_id", r"\.json$", "").alias("match_id"), (F.col("innings_number") + 1).alias("innings"), F.struct("balls", *sums).alias("document"),
    )
    both = ours.join(theirs, ["match_id", "innings"], "full")
    columns = [F.coalesce(F.col(side).balls, F.lit(0)).alias(f"{side}_balls") if name == "balls" else F.col(side)[name].alias(f"{side}_{name}") for name in ("balls", *sums) for side in ("feed", "document")]
    return both.select("match_id", "innings", *columns, F.coalesce(F.col("feed") == F.col("document"), F.lit(False)).alias("agrees"))
