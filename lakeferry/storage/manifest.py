"""Read and write manifests: single-line JSON metadata stored in the folder of each landed batch."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.model import RunResult
from lakeferry.storage.location import Location

# A hidden subfolder is the only location that Parquet readers skip but Spark can still read by explicit path.
MANIFEST_FILE = "_manifest/manifest.json"

# Manifest fields and their types, in order. ``last_watermark`` is the watermark before the run.
MANIFEST_FIELDS = {
    "source_catalog": "string",
    "source_schema": "string",
    "source_table": "string",
    "pk_columns": "string",
    "watermark_column": "string",
    "load_type": "string",
    "rows_loaded": "bigint",
    "last_watermark": "string",
    "new_watermark": "string",
    "run_id": "string",
    "load_timestamp": "string",
    "landing_path": "string",
}

# The date/time separator for each timestamp field.
TIME_SEPARATORS = {"last_watermark": " ", "new_watermark": " ", "load_timestamp": "T"}


def write_manifest(folder: Location, result: RunResult) -> None:
    """Write the manifest for the batch in ``result`` to ``folder``."""
    spec = result.spec
    values = (
        *spec.name,
        spec.pk_columns,
        spec.watermark_column,
        spec.load_type,
        result.rows_loaded,
        result.previous_watermark,
        result.watermark,
        result.run.run_id,
        result.run.started_at,
        result.folder,
    )
    manifest = {
        key: (
            value.isoformat(TIME_SEPARATORS[key])
            if isinstance(value, datetime)
            else value
        )
        for key, value in zip(MANIFEST_FIELDS, values, strict=True)
    }
    (folder / MANIFEST_FILE).write_text(json.dumps(manifest) + "\n")


def manifest_json_column() -> Column:
    """Serialize each row as manifest JSON. Expects one column per manifest field, with times as timestamps."""
    fields = [
        _format_timestamp(key) if key in TIME_SEPARATORS else F.col(key)
        for key in MANIFEST_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def read_manifest(folder: Location) -> dict[str, Any] | None:
    """Read the manifest of one batch, or return None if it has none."""
    file = folder / MANIFEST_FILE
    return json.loads(file.read_text()) if file.exists() else None


def read_manifests(spark: SparkSession, folders: Sequence[Location]) -> DataFrame:
    """Read the manifests of the given batches, one row each, leaving timestamps as the stored strings."""
    schema = ", ".join(
        f"{key} {data_type}" for key, data_type in MANIFEST_FIELDS.items()
    )
    paths = [(folder / MANIFEST_FILE).path for folder in folders]
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)


def _format_timestamp(key: str) -> Column:
    """Format a timestamp with six fractional digits, omitted if zero.

    Uses a cast because, unlike ``date_format``, it applies no time zone.
    """
    text = F.translate(F.col(key).cast("string"), " ", TIME_SEPARATORS[key])
    return (
        F.when(text.contains("."), F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0"))
        .otherwise(text)
        .alias(key)
    )
