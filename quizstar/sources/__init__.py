"""Source extracts: declared schemas, validated reads and warehouse storage."""

from quizstar.sources.tables import (
    SOURCE_NOT_NULL,
    SOURCE_SCHEMAS,
    SourceTables,
    read_source,
    source_tables,
)

__all__ = ["SOURCE_NOT_NULL", "SOURCE_SCHEMAS", "SourceTables", "read_source", "source_tables"]
