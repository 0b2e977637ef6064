"""Writing results: Parquet tables and CSV exports that replace their target, and the
maintained store of activity days behind incrementally kept tables."""

from idlespan.sinks.day_store import DayStore, entity_bucket, overwrite_partitions
from idlespan.sinks.files import history_schema, read_csv, write_csv, write_table

__all__ = [
    "DayStore",
    "entity_bucket",
    "history_schema",
    "overwrite_partitions",
    "read_csv",
    "write_csv",
    "write_table",
]
