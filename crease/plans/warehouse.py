"""The warehouse: every staged, intermediate and mart table as a lazy DataFrame.

``Warehouse(raw)`` builds each table on first use from the raw zone and
memoizes the DataFrame, so queries that touch several tables share one plan
per table. :meth:`Warehouse.materialize` writes the tables to a folder and
re-reads them, which cuts lineage for the many checks that run after a
build; :func:`refresh_warehouse` publishes the eleven marts.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import intermediate as inter
from crease.operators import marts
from crease.operators import staging as stg
from crease.operators.revisions import reworded
from crease.sources.raw import RawZone, read_table

MART_TABLES = [
    "dim_season", "dim_venue", "dim_team", "dim_player", "dim_match", "fact_matches",
    "fact_deliveries", "fact_player_performance", "fact_season_results", "bridge_match_team",
    "bridge_player_match_team",
]

# Tables written before the marts when a build is materialized, in dependency
# levels: each level is computed from the written copies of the level before,
# so no document is parsed twice, and the marts come from the written copies.
# The current documents come first: revisions are ranked once per build.
STAGE_LEVELS = [["documents", "stg_players", "stg_teams"], ["stg_matches", "balls", "rosters"], ["results", "performance"]]
STAGE_TABLES = [t for level in STAGE_LEVELS for t in level]

# Independent tables of one level are written by concurrent Spark jobs.
WRITERS = 4

# Staged matches and balls come out of the revision window, which is hash
# partitioned by match id; per-match aggregates and joins on match_id keep
# that partitioning and need no further shuffle of the ball table.
BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "docs": lambda w: stg.current_documents(w.raw.matches),
    "latest_match_revisions": lambda w: stg.latest_match_revisions(w.raw.matches),
    "documents": lambda w: stg.current_documents(w.raw.matches),
    "reworded": lambda w: reworded(w.raw.matches.select("record_id", F.md5("raw_payload").alias("payload_md5"))),
    "rosters": lambda w: stg.rosters_of(w.documents) if w.staged else stg.current_rosters(w.raw.matches),
    "stg_matches": lambda w: stg.matches_of(w.documents) if w.staged else stg.stg_matches(w.raw.matches),
    "stg_deliveries": lambda w: w.balls.select(*stg.STG_DELIVERY_COLUMNS),
    "stg_players": lambda w: stg.stg_players(w.raw.players, w.raw.matches),
    "stg_teams": lambda w: stg.stg_teams(w.raw.teams),
    "balls": lambda w: inter.ball_flags(stg.stg_deliveries(w.documents if w.staged else w.docs)),
    "int_match_deliveries": lambda w: inter.int_match_deliveries(w.balls),
    "results": lambda w: inter.match_results(w.stg_matches),
    "int_match_results": lambda w: inter.int_match_results(w.results),
    "performance": lambda w: inter.player_match_performance(w.balls),
    "dim_season": lambda w: marts.dim_season(w.stg_matches),
    "dim_venue": lambda w: marts.dim_venue(w.stg_matches),
    "dim_team": lambda w: marts.dim_team(w.stg_teams, w.stg_matches),
    "dim_player": lambda w: marts.dim_player(w.stg_players),
    "dim_match": lambda w: marts.dim_match(w.results),
    "fact_matches": lambda w: marts.fact_matches(w.results),
    "fact_deliveries": lambda w: marts.fact_deliveries(w.balls),
    "fact_player_performance": lambda w: marts.fact_player_performance(w.performance),
    "fact_season_results": lambda w: marts.fact_season_results(w.results, w.dim_season),
    "bridge_match_team": lambda w: marts.bridge_match_team(w.results),
    "bridge_player_match_team": lambda w: marts.bridge_player_match_team(w.rosters),
}


class Warehouse:
    """Lazily built tables of one raw zone (or of tables read back by name)."""

    def __init__(self, raw: RawZone | None = None, tables: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._tables: dict[str, DataFrame] = dict(tables or {})
        # Whether the current documents are written, so that no table need rank revisions again.
        self.staged = "documents" in self._tables

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """A warehouse over the raw tables of ``folder``."""
        return cls(RawZone.from_folder(spark, folder))

    @classmethod
    def from_marts(cls, spark: SparkSession, folder: str, names: list[str] | None = None) -> Warehouse:
        """A warehouse over tables already written to ``folder`` by name."""
        return cls(None, {n: read_table(spark, folder, n) for n in (names or MART_TABLES)})

    def having(self, **tables: DataFrame) -> Warehouse:
        """This warehouse with some tables given."""
        return Warehouse(self.raw, self._tables | tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in BUILDERS:
                raise KeyError(name)
            if self.raw is None and name in ("docs", "documents", "latest_match_revisions"):
                raise KeyError(f"{name} needs the raw zone")
            self._tables[name] = BUILDERS[name](self)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in BUILDERS:
            raise AttributeError(name)
        return self.table(name)

    def write(self, folder: str, names: list[str]) -> None:
        """Overwrite each named table under ``folder/<name>``; independent tables in parallel jobs."""
        frames = {n: self.table(n) for n in names}

        def one(n: str) -> None:
            frames[n].write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{n}")

        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            for f in [pool.submit(one, n) for n in names]:
                f.result()

    def stage(self, spark: SparkSession, folder: str) -> Warehouse:
        """Write the staged tables level by level and return a warehouse whose marts
        are computed from the written copies (the documents are parsed once)."""
        written: dict[str, DataFrame] = {}
        for level in STAGE_LEVELS:
            Warehouse(self.raw, written).write(folder, level)
            written.update({n: read_table(spark, folder, n) for n in level})
        return Warehouse(self.raw, written)

    def materialize(self, spark: SparkSession, folder: str) -> Warehouse:
        """Write the staged tables level by level, then the marts from the written
        copies; return a warehouse over the written tables."""
        written = dict(self.stage(spark, folder)._tables)
        Warehouse(self.raw, written).write(folder, MART_TABLES)
        written.update({n: read_table(spark, folder, n) for n in MART_TABLES})
        return Warehouse(self.raw, written)


def refresh_warehouse(w: Warehouse, spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the eleven marts under ``folder`` (overwrite) and report their read-back sizes.

    The staged tables are written first so the marts are computed from
    materialized inputs rather than re-parsing documents per mart.
    """
    w.materialize(spark, folder)
    counts = None
    for n in MART_TABLES:
        part = read_table(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
