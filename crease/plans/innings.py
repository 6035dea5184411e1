"""Ball-by-ball analysis: the score after every over, chances in a chase, partnerships, and duels of batter and bowler."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import blank_null, count_or_zero, flag, innings_balls, ratio_half_up, safe_ratio, std_team, team_wickets
from crease.operators import staging as stg
from crease.plans.warehouse import Warehouse

INNINGS = ["match_id", "innings_number"]


def innings_progression(w: Warehouse) -> DataFrame:
    """Runs, wickets and legal balls of every over, and the innings' totals after it.

    Overs with the same number in one innings form one row. ``run_rate`` is runs per six
    legal balls so far, null while there is none.
    """
    overs = w.fact_deliveries.groupBy(*INNINGS, "over_number").agg(
        F.max("batting_team").alias("batting_team"),
        F.max("is_super_over").alias("is_super_over"),
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        F.sum(1 - F.col("is_illegal_delivery")).alias("legal_balls"),
    )
    so_far = Window.partitionBy(*INNINGS).orderBy("over_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = overs.select("*", *[F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("runs", "wickets", "legal_balls")])
    return totals.withColumn("run_rate", safe_ratio(F.col("runs_so_far") * 6, "legal_balls_so_far"))


def _chase_state(balls: int) -> Column:
    """How hard a chase stands, from 0 to 12: runs needed per ball left, where lost wickets make a ball worth less; -1 once won."""
    balls_left = F.greatest(F.lit(balls) - F.col("legal_balls_so_far"), F.lit(0))
    wickets_left = F.greatest(F.lit(10) - F.col("wickets_so_far"), F.lit(0))
    worth = F.greatest(balls_left * F.pow(wickets_left / 10, F.lit(0.3)), F.lit(0.5))
    return F.when(F.col("runs_needed") <= 0, -1).otherwise(F.least(F.floor(F.col("runs_needed") / worth * 4), F.lit(12)).cast("int"))


def win_probability(w: Warehouse, balls: int = 120) -> DataFrame:
    """Chance of the side batting second to win, after every over of its innings.

    It is the share of wins among the overs of all other decided matches that stood as hard,
    with ten more overs counted as half won, so that rare states stay near one half. A match
    never counts for itself. ``balls`` is the length of an innings. ``won`` is null without a
    winner; a super over doesn't make one.
    """
    overs = innings_progression(w)
    targets = overs.where("innings_number = 0").groupBy("match_id").agg((F.sum("runs") + 1).alias("target"))
    winners = w.fact_matches.select("match_id", "winner")
    chases = overs.where("innings_number = 1 and not is_super_over").join(targets, "match_id", "left").join(winners, "match_id", "left")
    won = F.when(F.col("winner").isNotNull(), F.coalesce(F.col("winner") == F.col("batting_team"), F.lit(False)))
    stands = chases.select(
        "match_id", "over_number", "batting_team", (F.coalesce("target", F.lit(1)) - F.col("runs_so_far")).alias("runs_needed"),
        "legal_balls_so_far", "wickets_so_far", won.alias("won"),
    ).withColumn("state", _chase_state(balls))
    known = [F.count("won"), F.count_if("won")]
    learned = stands.groupBy("state").agg(*[c.alias(name) for c, name in zip(known, ("overs", "wins"))])
    own = Window.partitionBy("match_id", "state")
    others = stands.withColumns({f"own_{name}": c.over(own) for c, name in zip(known, ("overs", "wins"))}).join(F.broadcast(learned), "state")  # at most 14 states
    chance = (F.col("wins") - F.col("own_wins") + 5) / (F.col("overs") - F.col("own_overs") + 10)
    return others.select("match_id", "over_number", "batting_team", "runs_needed", "legal_balls_so_far", "wickets_so_far", "won", chance.alias("win_probability"))


def batter_bowler_matchups(w: Warehouse) -> DataFrame:
    """How each batter fared against each bowler in regular innings.

    Only wickets credited to the bowler count as dismissals. ``strike_rate`` is runs per 100
    balls faced, rounded half-up to 2 places; 0 if the pair met on wides only.
    """
    duels = w.fact_deliveries.where(~F.col("is_super_over")).groupBy("batter", "bowler", "match_id").agg(
        *[F.sum(c).cast("bigint").alias(name) for name, c in (("balls_faced", "is_ball_faced"), ("runs", "batter_runs"), ("fours", "is_four"), ("sixes", "is_six"), ("dismissals", "bowler_wickets"))]
    )
    sums = ["balls_faced", "runs", "fours", "sixes", "dismissals"]
    pairs = duels.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in sums])
    return pairs.withColumn("strike_rate", F.coalesce(ratio_half_up(F.col("runs") * 100, "balls_faced", 2), F.lit(0.0)))


PARTNERSHIP = (
    "struct<batter_1: string, batter_2: string, runs: bigint, legal_balls: bigint, batter_1_runs: bigint, "
    "batter_2_runs: bigint, wickets_before: bigint>"
)


def _partnerships(innings: Column) -> Column:
    """The partnerships of one innings in order, from a single walk over its balls."""
    zero = F.lit(0).cast("bigint")
    balls = F.transform(innings_balls(innings), lambda d: F.struct(
        blank_null(d["batter"]).alias("batter"), blank_null(d["non_striker"]).alias("partner"),
        count_or_zero(d["runs"]["batter"]).alias("batter_runs"), count_or_zero(d["runs"]["total"]).alias("runs"),
        team_wickets(d["wickets"]).alias("wickets"),
        F.when((count_or_zero(d["extras"]["wides"]) > 0) | (count_or_zero(d["extras"]["noballs"]) > 0), 0).otherwise(1).cast("bigint").alias("legal"),
    ))
    # ``least`` and ``greatest`` skip nulls: a missing partner comes last.
    balls = F.transform(balls, lambda b: b.withField("batter_1", F.least(b["batter"], b["partner"])).withField(
        "batter_2", F.when(b["partner"].isNotNull(), F.greatest(b["batter"], b["partner"]))
    ))

    def step(so_far: Column, b: Column) -> Column:
        last = so_far["last"]
        goes_on = b["batter_1"].eqNullSafe(last["batter_1"]) & b["batter_2"].eqNullSafe(last["batter_2"])
        plus = lambda name, more: (F.when(goes_on, last[name]).otherwise(zero) + more).alias(name)
        runs_of = lambda player: plus(f"{player}_runs", F.when(b["batter"] == b[player], b["batter_runs"]).otherwise(zero))
        return F.struct(
            F.when(goes_on | last.isNull(), so_far["ended"]).otherwise(F.concat(so_far["ended"], F.array(last))).alias("ended"),
            F.struct(
                b["batter_1"].alias("batter_1"), b["batter_2"].alias("batter_2"), plus("runs", b["runs"]), plus("legal_balls", b["legal"]),
                runs_of("batter_1"), runs_of("batter_2"), F.when(goes_on, last["wickets_before"]).otherwise(so_far["fallen"]).alias("wickets_before"),
            ).alias("last"),
            (so_far["fallen"] + b["wickets"]).alias("fallen"),
        )

    start = F.struct(F.array().cast(f"array<{PARTNERSHIP}>").alias("ended"), F.lit(None).cast(PARTNERSHIP).alias("last"), zero.alias("fallen"))
    return F.aggregate(balls, start, step, lambda end: F.when(end["last"].isNotNull(), F.concat(end["ended"], F.array(end["last"]))))


def batting_partnerships(w: Warehouse) -> DataFrame:
    """Runs that each pair of batters added while together, numbered within the innings.

    A partnership lasts as long as the same two players bat, in either role; a pair that
    comes together again starts a new one. A missing partner counts as a player and comes last.
    Documents are reduced to partnerships as they are read, so neither they nor balls are sorted.
    """
    summary = lambda i: F.struct(std_team(i["team"]).alias("batting_team"), flag(i["super_over"]).alias("is_super_over"), _partnerships(i).alias("partnerships"))
    matches = stg.innings_of(w.documents, summary) if w.staged else stg.current_innings(w.raw.matches, summary)
    innings = matches.select("match_id", F.posexplode_outer("innings").alias("innings_number", "i")).where("i is not null")
    pairs = innings.select(*INNINGS, "i.batting_team", "i.is_super_over", F.posexplode_outer("i.partnerships").alias("place", "p")).where("p is not null")
    return pairs.select(
        *INNINGS, (F.col("place") + 1).alias("partnership_number"), "batting_team", "is_super_over",
        "p.batter_1", "p.batter_2", "p.runs", "p.legal_balls", "p.batter_1_runs", "p.batter_2_runs", "p.wickets_before",
    )
