"""Profiling a table before it is onboarded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lakeferry.functions.names import quoted

COUNT_COLUMNS = ["row_count", "null_count", "distinct_count", "top_count"]


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's exact null, distinct and most-frequent-value counts, and its maximum string length.

    All columns share one scan and one shuffle. The table is unpivoted into one value column per data
    type, so values are compared in their native types rather than as strings.
    """
    groupable_df = df.selectExpr(*map(_to_groupable_expression, df.schema))
    data_types = dict.fromkeys(
        [StringType(), *(field.dataType for field in groupable_df.schema)]
    )
    value_columns = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }

    def build_stack_row(column_no: int, field: StructField) -> str:
        name = quoted(field.name)
        values = [
            name if data_type == field.dataType else "NULL"
            for data_type in value_columns
        ]
        return f"{column_no}, {name} IS NULL, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_row(*indexed_field)
        for indexed_field in enumerate(groupable_df.schema)
    )
    stack_columns = ["column_no", "is_null", *value_columns.values()]
    value_counts_df = (
        groupable_df.selectExpr(
            f"stack({len(groupable_df.columns)}, {stack_args}) AS ({', '.join(stack_columns)})"
        )
        .groupBy(stack_columns)
        .count()
    )
    stats_df = value_counts_df.groupBy("column_no").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE is_null) AS null_count"),
        F.expr("count_if(NOT is_null) AS distinct_count"),
        F.expr("max(count) FILTER (WHERE NOT is_null) AS top_count"),
        F.max(F.length(value_columns[StringType()])).alias("max_length"),
    )
    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.lit(df.columns)).alias("column_no", "column_name")
    )
    return (
        column_names_df.join(stats_df, "column_no", "left")
        .fillna(0, COUNT_COLUMNS)
        .drop("column_no")
    )


def _to_groupable_expression(field: StructField) -> str:
    """Return a SQL expression for ``field``, serializing variants to JSON bytes because Spark can't group by them."""
    name = quoted(field.name)
    return (
        f"binary(to_json({name})) AS {name}"
        if "variant" in field.dataType.simpleString()
        else name
    )
