"""Reference SQL (DuckDB dialect) for the file-intake queries that need no file decoding."""

from __future__ import annotations

from crease.sources.landing import DATASETS, MANIFEST_NAME

_ROUTE = "CASE " + " ".join(
    f"WHEN lower(stem) = '{d}' OR starts_with(lower(stem), '{d}_') THEN '{d}'" for d in DATASETS
) + " END"

UNLOADED_FILES_SQL = f"""
WITH files AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, lower(sha256(content)) AS file_hash,
    regexp_replace(regexp_extract(path, '([^/]*)$', 1), '^(.+)\\.[^.]*$', '\\1') AS stem,
    regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM landing_files
), new AS (
  SELECT *, row_number() OVER (PARTITION BY folder, file_hash ORDER BY path) AS n
  FROM files
  WHERE file_name <> '{MANIFEST_NAME}' AND file_hash NOT IN (SELECT file_hash FROM ingestion_metadata)
)
SELECT path, file_hash, {_ROUTE} AS dataset FROM new WHERE n = 1"""
