"""Readers, writers and storage locations."""

from quayside.sources.storage import shared_folder
from quayside.sources.tables import (
    SCHEMAS,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "read_table", "shared_folder", "table_path"]
