"""Readers with declared schemas, relational sources, and table sinks."""

from featurekiln.sources.tables import (
    SCHEMAS,
    check_schema,
    read_table,
    require_columns,
)
from featurekiln.sources.sinks import VersionedTable, write_snapshot, write_table

__all__ = [
    "SCHEMAS",
    "VersionedTable",
    "check_schema",
    "read_table",
    "require_columns",
    "write_snapshot",
    "write_table",
]
