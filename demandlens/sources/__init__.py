"""Declared schemas, readers of the raw inputs and writers of staged tables."""

from demandlens.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    read_table,
    read_inputs,
    read_csv_table,
)
from demandlens.sources.sinks import (
    committed_path,
    write_table,
    read_staged,
    export_forecast_csv,
    is_committed,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "read_table",
    "read_inputs",
    "read_csv_table",
    "committed_path",
    "write_table",
    "read_staged",
    "export_forecast_csv",
    "is_committed",
]
