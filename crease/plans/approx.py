"""Approximate summaries for very large ball histories.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summary of ``percentile_approx``; both merge partial sketches across
partitions, so memory per task stays constant however large the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans.filters import regular_match_totals
from crease.plans.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketches: at 2% a 5%
# error is two and a half standard deviations, so it holds with about 99%
# probability, with a quarter of the sketch size of a 1% target.
DISTINCT_RSD = 0.02

# Accuracy of the quantile summary: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_overview_counts(w: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct matches, batters, bowlers, batter-bowler pairs and venues over all balls."""
    balls = w.fact_deliveries.select("match_id", "batter", "bowler")
    venues = w.fact_matches.select("match_id", "venue").join(
        balls.select("match_id").distinct(), "match_id", "left_semi"
    )
    counts = balls.agg(
        F.approx_count_distinct("match_id", rsd).cast("double").alias("matches"),
        F.approx_count_distinct("batter", rsd).cast("double").alias("batters"),
        F.approx_count_distinct("bowler", rsd).cast("double").alias("bowlers"),
        F.approx_count_distinct(F.struct("batter", "bowler"), rsd).cast("double").alias("pairs"),
    )
    v = venues.agg(F.approx_count_distinct("venue", rsd).cast("double").alias("venues"))
    return counts.crossJoin(v)


def approx_run_quantiles(w: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per season: matches with balls, and approximate median and 90th percentile of match totals."""
    totals = regular_match_totals(w).join(w.fact_matches.select("match_id", "season"), "match_id")
    q = F.percentile_approx("match_runs", [0.5, 0.9], accuracy)
    agg = totals.groupBy("season").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
    return agg.select(
        "season", "matches",
        F.col("_q")[0].cast("bigint").alias("median_total"),
        F.col("_q")[1].cast("bigint").alias("p90_total"),
    )
