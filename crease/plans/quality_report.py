"""Run every declared check after a build, store failing rows, fail on errors only.

Freshness is checked first; when the raw zone is stale past the error limit
the remaining checks are skipped. Otherwise the warehouse is materialized
once under the store folder (so the fourteen checks read written tables
instead of re-parsing documents), each check's failing rows are written to
``<store>/<check_name>``, and the report counts the rows read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import quality as q
from crease.operators.revisions import match_revisions
from crease.plans.warehouse import WRITERS, Warehouse
from crease.sources.raw import read_table

# (check name, severity, check) in the order they run after freshness.
CHECKS: list[tuple[str, str, Callable[[Warehouse], DataFrame]]] = [
    ("not_null_violations", "error", q.not_null_violations),
    ("unique_violations", "error", q.unique_violations),
    ("accepted_value_violations", "error", q.accepted_value_violations),
    ("orphan_key_violations", "error", q.orphan_key_violations),
    ("expression_violations", "error", q.expression_violations),
    ("delivery_match_exists", "error", q.delivery_match_exists),
    ("match_season_exists", "error", q.match_season_exists),
    ("match_team_values", "error", q.match_team_values),
    ("team_references_exist", "error", q.team_references_exist),
    ("match_outcome_integrity", "error", q.match_outcome_integrity),
    ("participation_integrity", "error", q.participation_integrity),
    ("performance_reconciliation", "error", q.performance_reconciliation),
    ("performance_values", "error", q.performance_values),
    ("match_revisions", "warn", lambda w: match_revisions(w.raw.matches.join(w.reworded, "record_id", "left_semi"))),
]


class QualityCheckFailed(RuntimeError):
    """Raised by :meth:`QualityRun.raise_on_error` when an error check has failing rows."""


@dataclass
class QualityRun:
    report: DataFrame
    failed: bool
    store: str

    def raise_on_error(self) -> None:
        if self.failed:
            bad = [r["check_name"] for r in self.report.where("severity = 'error' AND NOT passed").collect()]
            raise QualityCheckFailed(f"data checks failed: {', '.join(bad)} (rows under {self.store})")


def _count_row(df: DataFrame, name: str, severity: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
        "failing_rows", (F.col("failing_rows") == 0).alias("passed"),
    )


def run_quality_checks(
    w: Warehouse, spark: SparkSession, store: str, now: dt.datetime | None = None, built: Warehouse | None = None
) -> QualityRun:
    """Runs all checks; failing rows go to ``store``, which must be outside the raw zone.

    ``built`` is the warehouse as :meth:`Warehouse.materialize` wrote it; by default one is written below ``store``.
    """
    store = store.rstrip("/")
    fresh = q.source_freshness(w.raw.matches, now)
    fresh.write.mode("overwrite").parquet(f"{store}/source_freshness")
    fresh = read_table(spark, store, "source_freshness")
    status = fresh.select("status").first()["status"]
    severity = "warn" if status == "warn" else "error"
    parts = [
        fresh.select(
            F.lit("source_freshness").alias("check_name"), F.lit(severity).alias("severity"),
            F.when(F.col("status") != "pass", 1).otherwise(0).cast("bigint").alias("failing_rows"),
            (F.col("status") == "pass").alias("passed"),
        )
    ]
    if status != "error":
        built = built or w.materialize(spark, f"{store}/warehouse")
        # Written, so that Spark knows how few they are when it joins them with documents.
        w.write(store, ["reworded"])
        built = built.having(reworded=read_table(spark, store, "reworded"))

        def run(name: str, check) -> None:
            check(built).write.mode("overwrite").parquet(f"{store}/{name}")

        # The checks are independent jobs over the written warehouse.
        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            for f in [pool.submit(run, name, check) for name, _, check in CHECKS]:
                f.result()
        for name, sev, _ in CHECKS:
            parts.append(_count_row(read_table(spark, store, name), name, sev))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    # Written, not cached: a cached report would be read again while a later run replaces its files.
    report.coalesce(1).write.mode("overwrite").parquet(f"{store}/report")
    report = read_table(spark, store, "report")
    failed = report.where((F.col("severity") == "error") & ~F.col("passed")).limit(1).count() > 0
    return QualityRun(report=report, failed=failed, store=store)
