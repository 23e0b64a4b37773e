"""Declared table schemas, readers and writers."""

from fraudscope.sources.readers import (
    MissingColumnsError,
    read_csv,
    read_table,
    stream_table,
    table_path,
)
from fraudscope.sources.schemas import SCHEMAS
from fraudscope.sources.writers import write_table

__all__ = [
    "MissingColumnsError",
    "SCHEMAS",
    "read_csv",
    "read_table",
    "stream_table",
    "table_path",
    "write_table",
]
