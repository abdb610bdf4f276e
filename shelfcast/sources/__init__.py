"""Input readers and versioned table storage."""

from shelfcast.sources.store import VersionedTable, shared_dir, stored_or_built, table_at
from shelfcast.sources.tables import day_columns, read_sales_wide, read_table

__all__ = [
    "VersionedTable",
    "day_columns",
    "read_sales_wide",
    "read_table",
    "shared_dir",
    "stored_or_built",
    "table_at",
]
