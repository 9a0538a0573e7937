import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.stored_table import StoredTable, split_and_store
from tests.support import to_multiset, collect_row_multiset


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, *rows):
    return create_local_dataframe(spark, "key int, amount bigint", rows)


def test_upsert_is_idempotent_per_batch_and_layer_count_is_bounded(spark, folder):
    for batch_no in (0, 1, 1, 2, 3, 0, 4, 5, 6, 7, 8):
        StoredTable(folder, add_up).upsert(
            make_amounts_df(spark, (None, 1), (None, 1), (batch_no, 1)), batch_no
        )
    table = StoredTable(folder, add_up)
    expected = to_multiset([(None, 18), *((key, 1) for key in range(9))])
    assert collect_row_multiset(table.read()) == expected
    assert len(table.data_folders()) <= 4
    assert collect_row_multiset(table.compact()) == expected
    assert (
        len(table.data_folders()),
        len(table.unused_folders()),
        table.has_batch(8),
    ) == (1, 9, True)


def test_small_upsert_does_not_rewrite_large_table(spark, folder):
    table = StoredTable(folder, add_up)
    table.upsert(
        spark.range(20_000).selectExpr(
            "int(id) AS key", "xxhash64(id) % 1000 AS amount"
        ),
        0,
    )
    (base_folder,) = table.data_folders()
    for batch_no in (1, 2, 3):
        table.upsert(make_amounts_df(spark, (-1, 1)), batch_no)
    assert table.data_folders()[0].path == base_folder.path
    assert collect_row_multiset(
        table.read(lambda rows: rows.where("key = -1"))
    ) == to_multiset([(-1, 3)])


def test_failed_write_leaves_last_version_readable(spark, folder):
    table = StoredTable(folder, add_up)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_amounts_df(spark, (1, 1)), 0)
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "bigint(raise_error('stop')) AS amount"
    )
    for write in (
        lambda: table.upsert(failing_df, 1),
        lambda: table.replace(failing_df),
    ):
        with pytest.raises(PySparkException):
            write()
    assert collect_row_multiset(table.read()) == to_multiset([(1, 1)])
    table.upsert(make_amounts_df(spark, (1, 1)), 1)
    assert collect_row_multiset(table.read()) == to_multiset([(1, 2)])


def test_replace_is_idempotent(spark, folder):
    table = StoredTable(folder)
    df = make_amounts_df(spark, (1, 1), (1, 1))
    assert (
        collect_row_multiset(table.replace(df))
        == collect_row_multiset(table.replace(df))
        == collect_row_multiset(df)
    )
    for replacement_df in (df, df.limit(0)):
        assert table.replace(replacement_df, partition_by=["key"]).dtypes == df.dtypes


def test_upsert_can_add_column_to_partitioned_table(spark, folder):
    table = StoredTable(folder)
    table.replace(make_amounts_df(spark, (1, 1), (2, 2)), partition_by=["key"])
    table.upsert(make_amounts_df(spark, (3, 3)).withColumn("note", F.lit("new")))
    assert collect_row_multiset(table.read()) == to_multiset(
        [(1, 1, None), (2, 2, None), (3, 3, "new")]
    )


def test_split_and_store_writes_both_tables_even_when_one_is_empty(spark, folder):
    valid_table = StoredTable(folder / "good")
    rejected_table = StoredTable(folder / "bad")
    df = make_amounts_df(spark, (1, 1), (None, 2))
    assert collect_row_multiset(
        split_and_store(df, F.col("key") > 0, valid_table, rejected_table)
    ) == collect_row_multiset(df)
    assert (
        collect_row_multiset(valid_table.read()),
        collect_row_multiset(rejected_table.read()),
    ) == (to_multiset([(1, 1)]), to_multiset([(None, 2)]))
    split_and_store(df, F.lit(True), valid_table, rejected_table)
    assert (rejected_table.read().columns, rejected_table.read().count()) == (
        ["key", "amount"],
        0,
    )
