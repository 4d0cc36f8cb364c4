"""Table sources and sinks: Parquet directories, databases, CSV, JSON and the warehouse."""

from tripmart.sources.connectors import ConnectorWarehouse
from tripmart.sources.loads import Load, Loads, PublishedTables
from tripmart.sources.schemas import SchemaError
from tripmart.sources.tables import (
    ParquetSource,
    Source,
    SourceLike,
    Tables,
    open_source,
)
from tripmart.sources.warehouse import (
    Warehouse,
    WarehouseLike,
    open_updatable,
    open_warehouse,
)

__all__ = [
    "ConnectorWarehouse",
    "Load",
    "Loads",
    "ParquetSource",
    "PublishedTables",
    "SchemaError",
    "Source",
    "SourceLike",
    "Tables",
    "Warehouse",
    "WarehouseLike",
    "open_source",
    "open_updatable",
    "open_warehouse",
]
