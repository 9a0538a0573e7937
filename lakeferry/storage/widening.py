"""Schema evolution and type widening for reading Parquet files with schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType

# The types that Spark's Parquet reader can widen each stored type to on read.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}


def union_with_schema_evolution(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls and widening types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def resolve_common_schema(
    spark: SparkSession, schemas: Sequence[StructType]
) -> StructType:
    """Return the schema that :func:`union_with_schema_evolution` produces for DataFrames with these schemas."""
    return (
        union_with_schema_evolution(
            [create_empty_df(spark, schema) for schema in schemas]
        ).schema
        if schemas[1:]
        else schemas[0]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet()


def is_readable_as(file_schema: StructType, read_schema: StructType) -> bool:
    """Return whether files written with ``file_schema`` can be read with ``read_schema``. Either may lack columns."""
    read_types = {field.name.lower(): field.dataType for field in read_schema}
    return all(
        _can_widen(field.dataType, read_types.get(field.name.lower(), field.dataType))
        for field in file_schema
    )


def _can_widen(from_type: DataType, to_type: DataType) -> bool:
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return (
            0
            <= to_type.scale - from_type.scale
            <= to_type.precision - from_type.precision
        )
    return to_type.simpleString() in (
        from_type.simpleString(),
        *_WIDER_TYPES.get(from_type.simpleString(), ()),
    )
