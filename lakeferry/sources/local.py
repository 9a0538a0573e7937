"""Build small Arrow tables and DataFrames from in-memory Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(schema: StructType, rows: Iterable[Sequence[Any]]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Create a DataFrame via Arrow, so that its size is known and it needs no Python workers on the executors."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)
