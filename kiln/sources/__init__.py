"""Table readers and writers, data manifests and model bundles."""

from kiln.sources.tables import (
    read_csv,
    read_latest,
    read_month,
    read_table,
    table_path,
    write_csv,
    write_parquet,
)

__all__ = ["read_csv", "read_latest", "read_month", "read_table", "table_path",
           "write_csv", "write_parquet"]
