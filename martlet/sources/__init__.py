"""Source and sink connectors: declared schemas, readers and writers."""

from martlet.sources.schemas import (
    DEFAULT_MEMBERS,
    FOREIGN_KEYS,
    LOOKUP_TABLES,
    MART_KEYS,
    MART_SCHEMAS,
    MART_TABLES,
    MONEY,
    MONEY_SUM,
    REQUIRED_COLUMNS,
    SOURCE_SCHEMAS,
    TEXT_WIDTHS,
)
from martlet.sources.tables import (
    SourceTables,
    conform_schema,
    fresh_dir,
    read_source,
    read_table,
    stage,
    workspace,
    write_table,
)

__all__ = [
    "DEFAULT_MEMBERS", "FOREIGN_KEYS", "LOOKUP_TABLES", "MART_KEYS", "MART_SCHEMAS",
    "MART_TABLES", "MONEY", "MONEY_SUM", "REQUIRED_COLUMNS", "SOURCE_SCHEMAS", "TEXT_WIDTHS",
    "SourceTables", "conform_schema", "fresh_dir", "read_source", "read_table", "stage",
    "workspace", "write_table",
]
