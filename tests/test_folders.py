"""Partition folders contain the same rows whether file I/O uses Arrow on the executors or Spark itself."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage import folders, moves
from lakeferry.storage.folders import (
    write_text_files,
    read_partition_folders,
    write_partition_folders,
)
from tests.support import to_multiset, collect_row_multiset

COLUMN_EXPRESSIONS = {
    "id": "id",
    "a.b c": "if(id % 5 = 0, null, concat('é', id))",
    "tiny": "tinyint(id % 100)",
    "price": "cast(id / 7 AS decimal(9, 4))",
    "total": "cast(id / 7 AS decimal(30, 5))",
    "day": "date '0001-01-01'",
    "zoned": "timestamp_micros(1741503600000001 + id)",
    "unzoned": "timestamp_ntz '2025-03-09 02:30:00.000001'",
    "nested": "array(named_struct('bytes', x'00ff', 'pairs', map('k', id)), null)",
}


def collect_json_rows(df):
    return collect_row_multiset(df.selectExpr("to_json(struct(*))"))


@pytest.mark.parametrize("schemes", [("file",), ()], ids=["with Arrow", "with Spark"])
def test_partition_folders_round_trip_rows_and_types(
    spark, folder, monkeypatch, schemes
):
    monkeypatch.setattr(moves, "ARROW_SCHEMES", schemes)
    monkeypatch.setattr(folders, "ROW_GROUP_BYTES", 1)
    base_df = spark.range(12_000).select(
        *(
            F.expr(expression).alias(name)
            for name, expression in COLUMN_EXPRESSIONS.items()
        )
    )
    keyed_df = base_df.withColumn(
        "key",
        F.expr(
            "CASE WHEN id < 9 THEN concat('k', id % 3) WHEN id > 9 THEN 'large' END"
        ),
    )
    root = folder / "a root"
    write_partition_folders(keyed_df, "key", root)
    write_text_files(
        create_local_dataframe(spark, "key string", [["k1"]]),
        "key",
        F.lit("é"),
        root,
        "_notes/note.txt",
    )
    assert Path(root.path, "key=k1/_notes/note.txt").read_text() == "é\n"

    inferred_df = spark.read.parquet(root.path)
    assert inferred_df.dtypes == keyed_df.dtypes and collect_json_rows(
        inferred_df
    ) == collect_json_rows(keyed_df)
    assert collect_json_rows(
        read_partition_folders(root, keyed_df.select("key"), base_df.schema)
    ) == collect_json_rows(keyed_df)
    selected_keys_df = create_local_dataframe(
        spark, "key string", [["k1"], ["k1"], ["absent"]]
    )
    expected_by_schema = {
        "ID long, lacking string": [(1, None), (4, None), (7, None)],
        "lacking int": [[None]] * 3,
    }
    for schema_ddl, expected in expected_by_schema.items():
        assert collect_row_multiset(
            read_partition_folders(
                root, selected_keys_df, StructType.fromDDL(schema_ddl)
            ).drop("key")
        ) == to_multiset(expected)
