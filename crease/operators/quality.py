"""Declared data checks over the staged and mart tables.

Every check returns the rows that break it; an empty result is a pass. The
generic checks (not null, unique, accepted values, relationships, row
rules) take their declarations as data and evaluate all declarations of a
kind with one or two shuffles: values of every declaration are unioned
into a ``(table_name, column_name, value)`` frame before grouping or
anti-joining, instead of one job per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.plans.warehouse import Warehouse

# Warehouse table behind each checked table name. The ball-level checks
# read the full ball rows, which carry the staged run columns.
CHECKED_TABLES = {"int_match_deliveries": "balls", "int_match_results": "results"}

# Declared not-null columns per table.
NOT_NULL = {
    "stg_matches": ["match_id", "season", "toss_winner"],
    "stg_deliveries": ["delivery_id", "match_id", "batter", "bowler", "team_wickets", "bowler_wickets"],
    "stg_players": ["player_id", "player_name"],
    "stg_teams": ["team_id", "team_name"],
    "int_match_deliveries": ["is_super_over", "is_ball_faced", "bowler_runs_conceded", "delivery_id",
                             "batter_runs", "total_runs"],
    "int_match_results": ["result_type"],
    "dim_player": ["player_key", "player_id", "player_name"],
    "dim_team": ["team_key", "team_id", "team_name"],
    "dim_season": ["season_key", "season"],
    "dim_venue": ["venue_key", "venue"],
    "dim_match": ["match_key", "match_id", "season_key"],
    "fact_deliveries": ["delivery_key", "match_key", "batter_runs", "total_runs"],
    "fact_matches": ["match_key", "season_key", "team_1_key", "team_2_key"],
    "fact_player_performance": ["performance_key", "match_key", "player_key", "balls_faced", "balls_bowled",
                                "runs_conceded", "runs_scored", "wickets"],
    "bridge_match_team": ["match_team_key", "match_key", "team_key", "is_win"],
    "bridge_player_match_team": ["player_match_key", "match_key", "player_key", "team_key"],
    "fact_season_results": ["season_key", "season"],
}

# Declared unique columns per table.
UNIQUE = {
    "stg_matches": ["match_id"],
    "stg_deliveries": ["delivery_id"],
    "stg_players": ["player_id"],
    "stg_teams": ["team_id"],
    "int_match_deliveries": ["delivery_id"],
    "dim_player": ["player_key", "player_id"],
    "dim_team": ["team_key", "team_id"],
    "dim_season": ["season_key", "season"],
    "dim_venue": ["venue_key", "venue"],
    "dim_match": ["match_key", "match_id"],
    "fact_deliveries": ["delivery_key"],
    "fact_matches": ["match_key"],
    "fact_player_performance": ["performance_key"],
    "bridge_match_team": ["match_team_key"],
    "bridge_player_match_team": ["player_match_key"],
    "fact_season_results": ["season_key", "season"],
}

# Declared value sets: (table, column) -> accepted values.
ACCEPTED_VALUES = {
    ("stg_matches", "toss_decision"): ["bat", "field"],
    ("int_match_deliveries", "is_ball_faced"): ["0", "1"],
    ("bridge_match_team", "is_win"): ["0", "1"],
}

# Declared foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("stg_deliveries", "match_id", "stg_matches", "match_id"),
    ("int_match_deliveries", "match_id", "dim_match", "match_id"),
    ("dim_match", "season_key", "dim_season", "season_key"),
    ("fact_matches", "season_key", "dim_season", "season_key"),
    ("fact_season_results", "season_key", "dim_season", "season_key"),
    ("dim_match", "venue_key", "dim_venue", "venue_key"),
    ("fact_matches", "venue_key", "dim_venue", "venue_key"),
    ("fact_deliveries", "match_key", "dim_match", "match_key"),
    ("fact_player_performance", "match_key", "dim_match", "match_key"),
    ("bridge_match_team", "match_key", "dim_match", "match_key"),
    ("bridge_player_match_team", "match_key", "dim_match", "match_key"),
    ("fact_matches", "winner_key", "dim_team", "team_key"),
    ("fact_matches", "team_1_key", "dim_team", "team_key"),
    ("fact_matches", "team_2_key", "dim_team", "team_key"),
    ("bridge_match_team", "team_key", "dim_team", "team_key"),
    ("bridge_player_match_team", "team_key", "dim_team", "team_key"),
    ("fact_player_performance", "player_key", "dim_player", "player_key"),
    ("bridge_player_match_team", "player_key", "dim_player", "player_key"),
]

# Declared row rules: (table, rule text). A rule is a SQL boolean expression.
ROW_RULES = [
    ("int_match_deliveries", "bowler_runs_conceded >= 0"),
    ("int_match_deliveries", "batter_runs >= 0"),
    ("fact_deliveries", "batter_runs >= 0"),
    ("fact_player_performance", "balls_faced >= 0"),
    ("fact_player_performance", "balls_bowled >= 0"),
    ("fact_player_performance", "runs_conceded >= 0"),
    ("fact_player_performance", "runs_scored >= 0"),
    ("fact_player_performance", "wickets >= 0"),
    ("int_match_deliveries", "total_runs >= batter_runs"),
    ("fact_deliveries", "total_runs >= batter_runs"),
]


def checked(w: Warehouse, table: str) -> DataFrame:
    return w.table(CHECKED_TABLES.get(table, table))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _values(w: Warehouse, table: str, column: str) -> DataFrame:
    return checked(w, table).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-null values of ``column`` with how often each occurs."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose non-null ``column`` is outside ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no ``key`` in the parent."""
    keys = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def expression_is_true(df: DataFrame, expression: str) -> DataFrame:
    """Rows for which the SQL boolean ``expression`` is false (null passes)."""
    return df.where(~F.expr(expression))


def not_null_violations(w: Warehouse, declared: dict[str, list[str]] = NOT_NULL) -> DataFrame:
    """Per declared (table, column) with nulls: the number of null rows. One scan per table."""
    parts = []
    for table, cols in declared.items():
        counts = checked(w, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows"))
            for c in cols
        ]))))
    return _union(parts).where(F.col("null_rows") > 0)


def unique_violations(w: Warehouse, declared: dict[str, list[str]] = UNIQUE) -> DataFrame:
    """Per declared (table, column) with repeats: repeated values and the extra rows they make."""
    values = _union([_values(w, t, c) for t, cols in declared.items() for c in cols])
    repeats = (
        values.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return repeats.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("repeated_values"),
        F.sum(F.col("n") - 1).cast("bigint").alias("excess_rows"),
    )


def accepted_value_violations(w: Warehouse, declared=ACCEPTED_VALUES) -> DataFrame:
    """Each value outside its declared set, with its number of rows; nulls pass."""
    parts = []
    for (table, column), accepted in declared.items():
        v = _values(w, table, column)
        parts.append(v.where(F.col("value").isNotNull() & ~F.col("value").isin(*accepted)))
    return _union(parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def orphan_key_violations(w: Warehouse, declared=RELATIONSHIPS) -> DataFrame:
    """Per declared foreign key with orphans: child rows whose value has no parent row.

    Child values are counted per distinct value first (map-side partial
    aggregation collapses a value held by a third of all rows), then the
    children of one parent column are anti-joined once against its keys.
    """
    by_parent: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for child, ccol, parent, pcol in declared:
        by_parent.setdefault((parent, pcol), []).append((child, ccol))
    parts = []
    for (parent, pcol), children in by_parent.items():
        values = (
            _union([_values(w, c, cc) for c, cc in children]).where(F.col("value").isNotNull())
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        )
        keys = checked(w, parent).select(F.col(pcol).cast("string").alias("value")).where(
            F.col("value").isNotNull()
        ).distinct()
        parts.append(values.join(keys, "value", "left_anti"))
    return _union(parts).groupBy("table_name", "column_name").agg(F.sum("n").alias("orphan_rows"))


def expression_violations(w: Warehouse, declared=ROW_RULES) -> DataFrame:
    """Per (table, rule) with violations: rows where the rule is false (null passes)."""
    by_table: dict[str, list[str]] = {}
    for table, rule in declared:
        by_table.setdefault(table, []).append(rule)
    parts = []
    for table, rules in by_table.items():
        counts = checked(w, table).agg(
            *[F.count_if(~F.expr(r)).alias(f"r{i}") for i, r in enumerate(rules)]
        )
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.col(f"r{i}").cast("bigint").alias("rows"))
            for i, r in enumerate(rules)
        ]))))
    return _union(parts).where(F.col("rows") > 0)


def _now_column(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    return F.timestamp_micros(F.lit(micros))


def freshness_status(age_us: Column) -> Column:
    """``pass`` up to 24 h, ``warn`` up to 72 h, else ``error``; null for an unknown age in microseconds."""
    hour = 3600 * 1_000_000
    return F.when(age_us > 72 * hour, "error").when(age_us > 24 * hour, "warn").when(age_us.isNotNull(), "pass")


def source_freshness(raw_matches: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Age of the newest raw match load: ``pass`` up to 24 h, ``warn`` up to 72 h, else ``error``, also for an empty table."""
    newest = raw_matches.agg(F.max("loaded_at").alias("newest_loaded_at"))
    age_us = F.unix_micros(_now_column(now)) - F.unix_micros(F.col("newest_loaded_at"))
    return newest.select(
        "newest_loaded_at",
        F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
        F.coalesce(freshness_status(age_us), F.lit("error")).alias("status"),
    )


def delivery_match_exists(w: Warehouse) -> DataFrame:
    """Staged balls whose match has no match-dimension row."""
    return w.stg_deliveries.select("delivery_id", "match_id").join(
        w.dim_match.select("match_id"), "match_id", "left_anti"
    ).select("delivery_id", "match_id")


def match_season_exists(w: Warehouse) -> DataFrame:
    """Matches whose season is null or missing from the season dimension."""
    m = w.dim_match.select("match_id", "season")
    # Find the missing seasons on distinct values first; the per-match join then
    # meets a tiny frame that AQE can broadcast after measuring it, so a season
    # holding many matches is never shuffled onto one task.
    missing = m.select("season").distinct().join(w.dim_season.select("season"), "season", "left_anti")
    return m.join(missing, m["season"].eqNullSafe(missing["season"]), "left_semi").select("match_id", "season")


def match_team_values(w: Warehouse) -> DataFrame:
    """Matches with a missing team or the same team on both sides."""
    m = w.stg_matches
    return m.where(
        F.col("team_1").isNull() | F.col("team_2").isNull() | (F.col("team_1") == F.col("team_2"))
    ).select("match_id", "team_1", "team_2")


def team_references_exist(w: Warehouse) -> DataFrame:
    """Team names used by matches (either slot or winner) that the team dimension lacks."""
    refs = w.stg_matches.select(
        "match_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("team_name"))
            for c in ("team_1", "team_2", "winner")
        ])),
    ).where(F.col("team_name").isNotNull())
    # Missing names are found on distinct values, then matched back to the
    # references (a small frame AQE can broadcast), so a team named in many
    # matches is never shuffled onto one task.
    missing = refs.select("team_name").distinct().join(w.dim_team.select("team_name"), "team_name", "left_anti")
    return refs.join(missing, "team_name", "left_semi").select("match_id", "column_name", "team_name")


def match_outcome_integrity(w: Warehouse) -> DataFrame:
    """Matches whose outcome fields contradict each other or name a team that did not play.

    Written with SQL's three-valued logic: a comparison with a null team is
    unknown and so never reports.
    """
    c = F.col

    def outsider(x: str) -> Column:
        return c(x).isNotNull() & (c(x) != c("team_1")) & (c(x) != c("team_2"))

    fault = (
        ((c("result_type") == "win") & c("winner").isNull())
        | ((c("result_type") == "win") & c("win_by_runs").isNull() & c("win_by_wickets").isNull())
        | (c("win_by_runs").isNotNull() & c("win_by_wickets").isNotNull())
        | ((c("result_type") == "tie") & c("winner").isNotNull())
        | outsider("winner")
        | outsider("eliminator")
        | outsider("toss_winner")
    )
    return w.results.where(fault).select(
        "match_id", "team_1", "team_2", "toss_winner", "winner", "eliminator", "result_type",
        "win_by_runs", "win_by_wickets",
    )


def participation_integrity(w: Warehouse) -> DataFrame:
    """Matches whose team rows, win totals or rosters do not fit together (repeats kept)."""
    sides = w.bridge_match_team.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("side_rows"), F.sum("is_win").alias("side_wins")
    )
    m = w.fact_matches.select("match_id", "match_winner").join(sides, "match_id", "left")
    expected = F.when(F.col("match_winner").isNotNull(), 1).otherwise(0)
    team_rows = m.where(
        (F.coalesce("side_rows", F.lit(0)) != 2) | (F.coalesce("side_wins", F.lit(0)) != expected)
    ).select("match_id", F.lit("team_rows").alias("check"))
    roster_team = w.bridge_player_match_team.select("match_id", "team_name").join(
        w.bridge_match_team.select("match_id", "team_name"), ["match_id", "team_name"], "left_anti"
    ).select("match_id", F.lit("roster_team").alias("check"))
    not_rostered = w.fact_player_performance.select("match_id", "player_name").join(
        w.bridge_player_match_team.select("match_id", "player_name"), ["match_id", "player_name"], "left_anti"
    ).select("match_id", F.lit("not_rostered").alias("check"))
    return team_rows.unionByName(roster_team).unionByName(not_rostered)


RECONCILED = ["runs", "balls_faced", "wickets", "runs_conceded", "balls_bowled"]


def performance_reconciliation(w: Warehouse) -> DataFrame:
    """Matches whose player totals differ from ball totals, or that exist on one side only."""
    balls = w.fact_deliveries.where(~F.col("is_super_over")).groupBy("match_id").agg(
        F.sum("batter_runs").alias("ball_runs"),
        F.sum("is_ball_faced").cast("bigint").alias("ball_balls_faced"),
        F.sum("bowler_wickets").alias("ball_wickets"),
        F.sum("bowler_runs_conceded").alias("ball_runs_conceded"),
        F.count_if(F.col("is_illegal_delivery") == 0).alias("ball_balls_bowled"),
    )
    players = w.fact_player_performance.groupBy("match_id").agg(
        F.sum("runs_scored").alias("player_runs"),
        F.sum("balls_faced").alias("player_balls_faced"),
        F.sum("wickets").alias("player_wickets"),
        F.sum("runs_conceded").alias("player_runs_conceded"),
        F.sum("balls_bowled").alias("player_balls_bowled"),
    )
    both = balls.withColumn("_b", F.lit(True)).join(players.withColumn("_p", F.lit(True)), "match_id", "full_outer")
    differs = F.col("_b").isNull() | F.col("_p").isNull()
    for k in RECONCILED:
        differs = differs | ~F.col(f"ball_{k}").eqNullSafe(F.col(f"player_{k}"))
    cols = ["match_id"] + [f"{side}_{k}" for k in RECONCILED for side in ("ball", "player")]
    return both.where(differs).select(*cols)


def performance_values(w: Warehouse) -> DataFrame:
    """Performance rows with negative runs, wickets or strike rate."""
    p = w.fact_player_performance
    return p.where((F.col("runs_scored") < 0) | (F.col("wickets") < 0) | (F.col("strike_rate") < 0)).select(
        "match_id", "player_name", "runs_scored", "wickets", "strike_rate"
    )
