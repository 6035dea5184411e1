"""Reference SQL (DuckDB dialect) for the warehouse refresh report."""

from __future__ import annotations

from crease.operators.staging_sql import with_tables
from crease.plans.warehouse import MART_TABLES

REFRESH_WAREHOUSE_SQL = with_tables(
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in MART_TABLES),
    *MART_TABLES,
)
