"""Catalogs in which many schemas contain the same tables, read one table at a time across schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.operators.joins import lookup, salted_lookup

# Identifies a row's source schema in a multi-schema read. It is not written to the landing zone.
SCHEMA_COLUMN = "__schema"
MAX_BROADCAST_ROWS = 100_000


class SchemaCatalog(ABC):
    name: str

    @abstractmethod
    def schemas(self) -> DataFrame:
        """Return the distinct schema names in :data:`SCHEMA_COLUMN`."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names of the tables that every schema contains."""

    @abstractmethod
    def shape(self, table: str) -> DataFrame:
        """Return a DataFrame with the table's columns."""

    @abstractmethod
    def read(self, table: str, schemas_df: DataFrame) -> DataFrame:
        """Read the table from at least the given schemas, tagging each row with its :data:`SCHEMA_COLUMN`."""


class DistrictCatalog(SchemaCatalog):
    """The ERP with one schema per district: each has its own customers and their related rows, and all products."""

    name = erp.CATALOG

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._tables = {
            spec.name.table: erp.read(spark, data_dir, spec.name.table)
            for spec in erp.SOURCE_TABLES
        }

    def schemas(self) -> DataFrame:
        return self._customers().select(SCHEMA_COLUMN).distinct()

    def table_names(self) -> list[str]:
        return list(self._tables)

    def shape(self, table: str) -> DataFrame:
        return self._tables[table]

    def read(self, table: str, schemas_df: DataFrame) -> DataFrame:
        df = self._tables[table]
        df = df.where(F.col("row_end").isNull()) if "row_end" in df.columns else df
        if "district" in df.columns:
            return df.withColumn(SCHEMA_COLUMN, F.col("district"))
        if "customer_id" in df.columns:
            customers_df = lookup(
                self._customers(), schemas_df, [SCHEMA_COLUMN], "left_semi"
            )
            return salted_lookup(df, customers_df, ["customer_id"], "inner")
        if "tank_id" in df.columns:
            tanks_df = (
                self.read("tank", schemas_df)
                .select("tank_id", SCHEMA_COLUMN)
                .distinct()
            )
            return salted_lookup(df, tanks_df, ["tank_id"], "inner")
        # Every schema has a full copy of a shared table, so this cross join is no larger than the required output.
        return schemas_df.join(
            F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
        )

    def _customers(self) -> DataFrame:
        return self._tables["fuel_customer"].select(
            "customer_id", F.col("district").alias(SCHEMA_COLUMN)
        )
