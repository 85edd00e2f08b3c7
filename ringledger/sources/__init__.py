"""Table schemas, readers and writers, and stored-page extraction."""

from ringledger.sources.tables import (
    SCHEMAS, read_table, write_table, table_path, with_row_key,
)

__all__ = ["SCHEMAS", "read_table", "write_table", "table_path", "with_row_key"]
