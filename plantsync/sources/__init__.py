"""Sources and sinks: declared-schema scans, JDBC reads and snapshot writes."""

from plantsync.sources.sinks import (
    append_jdbc,
    append_rows,
    ensure_table,
    materialize,
    new_run_dir,
    work_root,
    write_snapshot,
)
from plantsync.sources.tables import Tables, empty_table, read_jdbc, read_table, read_target, table_path

__all__ = [
    "Tables",
    "append_jdbc",
    "append_rows",
    "empty_table",
    "ensure_table",
    "materialize",
    "new_run_dir",
    "read_jdbc",
    "read_table",
    "read_target",
    "table_path",
    "work_root",
    "write_snapshot",
]
