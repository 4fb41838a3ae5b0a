"""Table readers with fixed schemas and helpers for shared job storage."""

from tremorcast.sources.storage import job_dir, shared_root
from tremorcast.sources.tables import SCHEMAS, read_table, scan_panel, table_path, write_table

__all__ = ["SCHEMAS", "read_table", "scan_panel", "table_path", "write_table", "job_dir", "shared_root"]
