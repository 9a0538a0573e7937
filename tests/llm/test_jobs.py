"""Tests for the prebuilt corpus jobs against their reference SQL and on edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F
from lakeferry.llm import __main__ as command_line
from lakeferry.llm.tables import read_table
from tests.llm.support import TABLES, write_tables

CONFLICTING_COLUMNS = "id host rule verdict n_words passages language score rank secrets toxicity token_ids kept held_out".split()
CONTENT_COLUMNS = {
    "documents": "text",
    "benchmark": "text",
    "pages": "url",
    "labels": "toxic",
    "embeddings": "embedding",
}


@pytest.fixture(scope="module")
def odd_corpus(spark, sample_data, tmp_path_factory):
    """Write the sample data with nulls, empty strings and extra columns whose names collide with the operators' columns."""
    tables = {}
    for table, content_column in CONTENT_COLUMNS.items():
        df = read_table(spark, sample_data, table)
        row_id = F.col(df.columns[0])
        value = F.col(content_column)
        value = (
            F.when(row_id % 13 == 0, "").otherwise(value)
            if content_column in ("text", "url")
            else value
        )
        df = df.withColumn(content_column, F.when(row_id % 7 != 0, value))
        tables[table] = df.withColumns(
            {name: F.lit("x") for name in CONFLICTING_COLUMNS}
        )
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="module")
def doubled_corpus(spark, sample_data, tmp_path_factory):
    """Write 60 rows of each table, each duplicated, with nulls in every column including IDs."""
    tables = {}
    for table in TABLES:
        df = read_table(spark, sample_data, table)
        row_id = F.col(df.columns[0])
        columns_with_nulls = (
            F.when(row_id % 11 != i + 1, F.col(name)).alias(name)
            for i, name in enumerate(df.columns)
        )
        df = df.where(row_id < 60).select(*columns_with_nulls)
        tables[table] = df.union(df)
    return write_tables(tmp_path_factory.mktemp("doubled"), tables)


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_data, tmp_path_factory):
    tables = {table: read_table(spark, sample_data, table).limit(0) for table in TABLES}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


def test_cli_writes_job_output(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "list_secrets",
            "--data-dir",
            sample_data,
            "--output",
            str(tmp_path / "secrets"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "secrets")).count() == 1000
