"""Reading raw exports with declared schemas, writing layers and extracts."""

from shoplens.sources.layers import LayerStore, store_tables, stored_tables
from shoplens.sources.raw import RAW_TABLES, MissingColumnsError, load_raw, read_raw_table
from shoplens.sources.sinks import export_csv, materialize, register_catalog

__all__ = [
    "LayerStore",
    "RAW_TABLES",
    "MissingColumnsError",
    "export_csv",
    "load_raw",
    "materialize",
    "read_raw_table",
    "register_catalog",
    "store_tables",
    "stored_tables",
]
