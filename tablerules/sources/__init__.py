"""Table sources and sinks: declared schemas, typed scans, writes, named views."""

from tablerules.sources.schemas import SPECS, TableSpec
from tablerules.sources.tables import (
    SchemaMismatch, define_view, load, scan, write_and_reload, write_table,
)

__all__ = ["SPECS", "TableSpec", "SchemaMismatch", "define_view", "load", "scan",
           "write_and_reload", "write_table"]
