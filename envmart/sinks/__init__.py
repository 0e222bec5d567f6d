"""Writers: landing CSV files and Parquet tables (overwrite, append, insert-only merge)."""

from envmart.sinks.landing import write_landing
from envmart.sinks.tables import (
    append,
    ensure_table,
    ensure_table_like,
    merge_insert_only,
    overwrite,
    publish,
    read_table_at,
)

__all__ = [
    "append",
    "ensure_table",
    "ensure_table_like",
    "merge_insert_only",
    "overwrite",
    "publish",
    "read_table_at",
    "write_landing",
]
