"""Ingest relational tables into a Parquet data lake with Spark and maintain its integrity.

This module exports the full ingestion API. The subpackages cover the upstream and downstream steps.
"""

from lakeferry.ingest.deadlines import TimeLimitError, ingest_within
from lakeferry.ingest.keyset import ingest_by_cursor
from lakeferry.ingest.load import (
    ingest_full,
    ingest_incremental,
    ingest_table,
    write_table,
)
from lakeferry.ingest.many_schemas import ingest_schemas
from lakeferry.ingest.strategies import (
    backfill,
    catch_up,
    ingest_up_to_start,
    ingest_with_overlap,
)
from lakeferry.ingest.table_list import (
    IngestionError,
    Retries,
    ingest_tables,
    require_success,
)
from lakeferry.model import (
    FULL,
    INCREMENTAL,
    Run,
    RunResult,
    SharedTable,
    SpecError,
    TableName,
    TableSpec,
)
from lakeferry.plans.config import read_table_list
from lakeferry.session import build_session
from lakeferry.sources.base import FrameSource, Source
from lakeferry.sources.file_index import IndexedSource
from lakeferry.storage.folder_ledger import FolderLedger
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import CatalogLedger, OvertakenError
from lakeferry.storage.location import Location

__all__ = [
    "FULL",
    "INCREMENTAL",
    "CatalogLedger",
    "FolderLedger",
    "FrameSource",
    "IndexedSource",
    "IngestionError",
    "Lake",
    "Location",
    "OvertakenError",
    "Retries",
    "Run",
    "RunResult",
    "SharedTable",
    "Source",
    "SpecError",
    "TableName",
    "TableSpec",
    "TimeLimitError",
    "backfill",
    "build_session",
    "catch_up",
    "ingest_by_cursor",
    "ingest_full",
    "ingest_incremental",
    "ingest_schemas",
    "ingest_table",
    "ingest_tables",
    "ingest_up_to_start",
    "ingest_with_overlap",
    "ingest_within",
    "read_table_list",
    "require_success",
    "write_table",
]
