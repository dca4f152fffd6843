"""Readers and writers with declared schemas."""

from fieldbook.sources.tables import SCHEMAS, read_table, table_path
from fieldbook.sources.files import (
    csv_scan,
    csv_sink,
    optional_source,
    partition_scan,
    report_bundle,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "csv_scan",
    "csv_sink",
    "optional_source",
    "partition_scan",
    "report_bundle",
    "write_table",
]
