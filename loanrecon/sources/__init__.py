"""Reading the inputs with declared schemas, and storing results."""

from loanrecon.sources.readers import (
    LoanTables,
    SchemaMismatch,
    check_schema,
    load_tables,
    read_table,
    table_paths,
)
from loanrecon.sources.store import (
    PartitionedTable,
    materialize,
    new_run_folder,
    shared_folder,
)

__all__ = [
    "LoanTables",
    "SchemaMismatch",
    "check_schema",
    "load_tables",
    "read_table",
    "table_paths",
    "PartitionedTable",
    "materialize",
    "new_run_folder",
    "shared_folder",
]
