"""Reference SQL (DuckDB dialect) for the incremental and streaming jobs.

Their final state must equal the batch answer over the whole raw table,
whatever the batching, arrival order or restarts, so the batch SQL states it.
"""

from __future__ import annotations

from crease.operators.staging_sql import with_tables
from crease.plans.pages_sql import SEASON_TRENDS_SQL

UPSERT_CURRENT_MATCHES_SQL = with_tables(
    "SELECT record_id, source_revision, file_hash, loaded_at, raw_payload FROM latest_match_revisions",
    "latest_match_revisions",
)

STREAM_LATEST_MATCHES_SQL = with_tables(
    "SELECT record_id, source_revision, file_hash, loaded_at FROM latest_match_revisions",
    "latest_match_revisions",
)

STREAM_SEASON_TRENDS_SQL = SEASON_TRENDS_SQL
