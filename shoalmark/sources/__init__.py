"""Reading source tables and writing results."""

from shoalmark.sources.catalog import Buckets, Catalog, table_sizes
from shoalmark.sources.scratch import (
    Saver,
    bucketed_tables,
    materialize,
    shuffles_released,
    working_tables,
)
from shoalmark.sources.statements import StatementError, run_statement
from shoalmark.sources.tables import (
    MissingColumnsError,
    MissingTableError,
    load,
    load_all,
    require_columns,
)
from shoalmark.sources.workspace import Report, Workspace

__all__ = [
    "Buckets",
    "Catalog",
    "MissingColumnsError",
    "MissingTableError",
    "Report",
    "Saver",
    "StatementError",
    "Workspace",
    "bucketed_tables",
    "load",
    "load_all",
    "materialize",
    "require_columns",
    "run_statement",
    "shuffles_released",
    "table_sizes",
    "working_tables",
]
