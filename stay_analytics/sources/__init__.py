"""Reading and writing tables and message streams."""

from stay_analytics.sources.storage import (
    committed_path,
    create_table_if_absent,
    new_run_dir,
    overwrite_table,
    read_table,
    table_exists,
    work_root,
)
from stay_analytics.sources.tables import (
    read_admission_messages,
    read_named_table,
    register_external_table,
    scan_registered_table,
)

__all__ = [
    "committed_path",
    "create_table_if_absent",
    "new_run_dir",
    "overwrite_table",
    "read_admission_messages",
    "read_named_table",
    "read_table",
    "register_external_table",
    "scan_registered_table",
    "table_exists",
    "work_root",
]
