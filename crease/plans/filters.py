"""Dashboard filters and the two filtered views every page starts from.

Team and player mean different things for matches and for performances:
a match passes the team filter when the team played in it, a performance
passes when the player represented that team in that match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import season_year
from crease.operators.marts import match_sides
from crease.plans.warehouse import Warehouse


@dataclass(frozen=True)
class Filters:
    """Optional selections; ``None`` means no filter.

    Names match as exact text. ``season_from`` and ``season_to`` compare leading
    years and include both ends.
    """

    season: str | None = None
    team: str | None = None
    player: str | None = None
    venue: str | None = None
    season_from: str | None = None
    season_to: str | None = None
    winner: str | None = None
    toss_decision: str | None = None
    result_type: str | None = None

    def match_conditions(self) -> list[Column]:
        """Conditions on the match alone, whoever played in it."""
        equal = {"season": self.season, "venue": self.venue, "match_winner": self.winner,
                 "toss_decision": self.toss_decision, "result_type": self.result_type}
        found = [F.col(name) == value for name, value in equal.items() if value is not None]
        if self.season_from is not None:
            found.append(season_year("season") >= season_year(F.lit(self.season_from)))
        if self.season_to is not None:
            found.append(season_year("season") <= season_year(F.lit(self.season_to)))
        return found


NO_FILTERS = Filters()


def filtered_matches(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """``fact_matches`` rows that pass all filters: team in either slot, player in either roster."""
    m = w.fact_matches
    for condition in f.match_conditions():
        m = m.where(condition)
    if f.team is not None:
        m = m.where((F.col("team_1") == f.team) | (F.col("team_2") == f.team))
    if f.player is not None:
        rostered = w.bridge_player_match_team.where(F.col("player_name") == f.player).select("match_id")
        m = m.join(rostered, "match_id", "left_semi")
    return m


def filtered_sides(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """The filtered matches once per side, built from the match rows without a join."""
    return match_sides(filtered_matches(w, f).where(F.col("match_id").isNotNull()))


def filtered_performances(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """``fact_player_performance`` rows of matches that pass the match filters, of the
    player, for the team the player represented in that match."""
    p = w.fact_player_performance
    if f.match_conditions():
        m = w.fact_matches
        for condition in f.match_conditions():
            m = m.where(condition)
        p = p.join(m.select("match_id"), "match_id", "left_semi")
    if f.player is not None:
        p = p.where(F.col("player_name") == f.player)
    if f.team is not None:
        represented = w.bridge_player_match_team.where(F.col("team_name") == f.team).select(
            "match_id", "player_name"
        )
        p = p.join(represented, ["match_id", "player_name"], "left_semi")
    return p


def regular_match_totals(w: Warehouse) -> DataFrame:
    """Per match with regular-innings balls: runs, team wickets and balls bowled.

    Aggregated before any join to the (much smaller) match tables.
    """
    balls = w.fact_deliveries.where(~F.col("is_super_over"))
    return balls.groupBy("match_id").agg(
        F.sum("total_runs").alias("match_runs"),
        F.sum("is_wicket").alias("match_wickets"),
        F.count(F.lit(1)).alias("match_balls"),
    )
