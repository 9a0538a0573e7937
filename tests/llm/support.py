"""Helpers for building small test corpora and comparing corpus jobs with their reference SQL."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.local import create_local_dataframe
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string"
TABLES = ("documents", "benchmark", "pages", "labels", "embeddings")


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return create_local_dataframe(
        spark, DOCUMENTS_SCHEMA, enumerate(texts)
    ).repartition(partitions)


def collect_ordered_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column_name] for row in df.toArrow().sort_by("doc_id").to_pylist()]


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    """Generate random words that are unlikely to contain a repeated n-gram."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def write_tables(folder: Path, tables: Mapping[str, DataFrame]) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def assert_result_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result contains the SQL query's columns, with the same types and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert actual_rows == expected_rows
