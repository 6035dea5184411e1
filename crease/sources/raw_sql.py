"""Reference SQL (DuckDB dialect) for the raw-zone views."""

from __future__ import annotations

COMMITTED_RAW_RECORDS_SQL = """
WITH rows AS (
  SELECT 'matches' AS dataset, * FROM raw_matches
  UNION ALL SELECT 'players', * FROM raw_players
  UNION ALL SELECT 'teams', * FROM raw_teams
  UNION ALL SELECT 'deliveries', * FROM raw_deliveries
), committed AS (
  SELECT * FROM rows WHERE file_hash IN (SELECT file_hash FROM ingestion_metadata WHERE load_status = 'LOADED')
)
SELECT c.dataset, c.record_id, c.source_file, c.file_hash, c.raw_payload, c.loaded_at
FROM committed c
JOIN (SELECT dataset, file_hash, max(loaded_at) AS loaded_at FROM committed GROUP BY dataset, file_hash) l
  ON l.dataset = c.dataset AND l.file_hash = c.file_hash AND l.loaded_at = c.loaded_at"""
