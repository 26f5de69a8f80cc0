"""Sources and sinks: raw Parquet extracts, CSV extracts and built tables."""

from planwright.sources.csv import read_dimension_csv, write_dimension_csv
from planwright.sources.raw import (
    CELL_SCHEMA,
    read_cells,
    read_dimension,
    read_dimensions,
    read_table,
    table_path,
)
from planwright.sources.tables import (
    is_stored,
    materialize,
    read_materialized,
    replace_partition,
    table_location,
)

__all__ = [
    "CELL_SCHEMA",
    "is_stored",
    "materialize",
    "read_cells",
    "read_dimension",
    "read_dimension_csv",
    "read_dimensions",
    "read_materialized",
    "read_table",
    "replace_partition",
    "table_location",
    "table_path",
    "write_dimension_csv",
]
