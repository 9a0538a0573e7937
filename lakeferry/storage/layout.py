"""Folder layout of the landing zone::

    <root>/<schema>/<table>/load_type=full
    <root>/<schema>/<table>/load_type=incr/ingestion_date=<run start date>/run_id=<id>
    <root>/<schema>/<table>/_records/increments         schema metadata for each increment
    <root>/_records/shared/<table>                      schema metadata for each multi-schema load
    <root>/_pending/<catalog>/<schema>/<table>/<name>   snapshots being promoted or replaced
    <root>/_replaced/<name>                             obsolete snapshots

Paths can be built with Python functions for a single run, or with column expressions for many runs at once.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.model import FULL, INCREMENTAL, Run, TableName, TableSpec

LOAD_TYPE_PARTITION_KEY = "load_type"
SNAPSHOT_FOLDER = f"{LOAD_TYPE_PARTITION_KEY}={FULL}"
INCREMENTS_FOLDER = f"{LOAD_TYPE_PARTITION_KEY}={INCREMENTAL}"
DATE_PARTITION_KEY = "ingestion_date"
RUN_PARTITION_KEY = "run_id"
RECORDS_FOLDER = "_records/increments"
SHARED_RECORDS_FOLDER = "_records/shared"
PENDING_FOLDER = "_pending"
REPLACED_FOLDER = "_replaced"

# Path separators and glob metacharacters. "%" must come first to avoid double escaping.
ESCAPED_CHARACTERS = "%/\\:*?[]{}"
RESERVED_PATH_SEGMENTS = ("", ".", "..")


def folder_name(name: str) -> str:
    """Escape ``name`` as a single path segment. Ordinary names are unchanged."""
    for character in ESCAPED_CHARACTERS:
        name = name.replace(character, f"%{ord(character):02X}")
    return f"%{name}" if name in RESERVED_PATH_SEGMENTS else name


def decode_folder_name(folder: str) -> str:
    """Decode a path segment escaped by :func:`folder_name`."""
    return (
        folder[1:]
        if folder.startswith("%") and folder[1:] in RESERVED_PATH_SEGMENTS
        else unquote(folder)
    )


def table_path(name: TableName) -> str:
    return f"{folder_name(name.schema)}/{folder_name(name.table)}"


def pending_path(name: TableName) -> str:
    return "/".join([PENDING_FOLDER, *map(folder_name, name)])


def batch_path(spec: TableSpec, run: Run) -> str:
    """Return the path of a run's batch folder, relative to the root."""
    if not spec.is_incremental:
        return f"{table_path(spec.name)}/{SNAPSHOT_FOLDER}"
    ingestion_date = run.started_at.date().isoformat()
    return f"{table_path(spec.name)}/{INCREMENTS_FOLDER}/{DATE_PARTITION_KEY}={ingestion_date}/{run_folder(run.run_id)}"


def run_folder(run_id: str) -> str:
    return f"{RUN_PARTITION_KEY}={folder_name(run_id)}"


def folder_name_column(name: Column) -> Column:
    """Return the column equivalent of :func:`folder_name`."""
    escaped = name
    for character in ESCAPED_CHARACTERS:
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.when(
        name.isin(*RESERVED_PATH_SEGMENTS), F.concat(F.lit("%"), name)
    ).otherwise(escaped)


def partition_value(name: Column) -> Column:
    """Return the partition value that Spark parses from a folder named by :func:`folder_name`."""
    return F.when(
        name.isin(*RESERVED_PATH_SEGMENTS), F.concat(F.lit("%"), name)
    ).otherwise(name)


def batch_path_column(
    schema: Column,
    table: Column,
    load_type: Column,
    ingestion_date: Column,
    run_id: Column,
) -> Column:
    """Return the column equivalent of :func:`batch_path` from already escaped segments; null if a required one is null."""
    increment_suffix = F.concat(
        F.lit(f"/{DATE_PARTITION_KEY}="),
        ingestion_date.cast("string"),
        F.lit(f"/{RUN_PARTITION_KEY}="),
        run_id,
    )
    suffix = F.when(load_type == INCREMENTAL, increment_suffix).otherwise("")
    return F.concat(
        schema,
        F.lit("/"),
        table,
        F.lit(f"/{LOAD_TYPE_PARTITION_KEY}="),
        load_type,
        suffix,
    )
