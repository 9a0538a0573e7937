"""Schemas and table specs for the built-in jobs: a heating-fuel distributor's ERP and its data lake.

Every job takes a ``data_dir`` containing a ``<table>.parquet`` file or folder for each table
below. Source tables with ``row_start`` retain history: a row was valid from ``row_start``
until ``row_end``. All timestamps are UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeferry.model import FULL, INCREMENTAL, SharedTable, TableName, TableSpec
from lakeferry.storage.ledger import LEDGER_SCHEMA
from lakeferry.storage.listing import LISTING_SCHEMA

CATALOG = "erp"
SCHEMA = "dbo"

# When the tables were exported. Reports use this as the current time.
EXPORTED_AT = datetime(2025, 4, 1)

# Start times of the scheduled loads that jobs replay: midnight, about every ten days.
LOAD_DATES = (
    datetime(2025, 3, 1),
    datetime(2025, 3, 11),
    datetime(2025, 3, 21),
    EXPORTED_AT,
)

_CUSTOMER_COLUMNS = """
    customer_id bigint, district string, customer_name string, account_type string, tier_code string,
    credit_limit decimal(12,2), is_active boolean, merged_into_id bigint,
    contact struct<email:string,phone:string>, tags array<string>, notes string, row_version binary,
    modified_date timestamp_ntz"""

SCHEMAS = {
    "fuel_customer": _CUSTOMER_COLUMNS,
    "tank": """
        tank_id bigint, customer_id bigint, address_id bigint, serial_no string, capacity_gal int,
        ownership string, installed_on date, modified_date timestamp_ntz,
        row_start timestamp_ntz, row_end timestamp_ntz""",
    "customer_address": """
        customer_id bigint, address_id bigint, address_kind string, street string, postal_code string,
        route_id bigint, access_notes string, modified_date timestamp_ntz,
        row_start timestamp_ntz, row_end timestamp_ntz""",
    "delivery_line_item": """
        delivery_id bigint, line_number int, customer_id bigint, tank_id bigint, product_id bigint,
        tier_code string, delivered_at timestamp_ntz, quantity decimal(10,1), unit_price decimal(9,4),
        modified_date timestamp_ntz, row_start timestamp_ntz, row_end timestamp_ntz""",
    "tank_reading": """
        tank_id bigint, sensor_id string, reading_timestamp timestamp_ntz, level_pct decimal(5,1),
        temperature_c double, alarm_codes array<string>, raw_frame binary, row_start timestamp_ntz""",
    "delivery_route": """
        route_id bigint, district string, route_name string, service_days array<string>, is_active boolean""",
    "product_catalog": """
        product_id bigint, product_name string, category string, unit_of_measure string, is_active boolean,
        product_notes string""",
    "price_tier": "product_id bigint, tier_code string, effective_date date, list_price decimal(9,4)",
    "table_spec": """
        spec_id bigint, source_catalog string, source_schema string, source_table string, pk_columns string,
        watermark_column string, load_type string, num_partitions string, landing_root string""",
    "ingestion_ledger": LEDGER_SCHEMA,
    "landed_customer": f"""{_CUSTOMER_COLUMNS},
        _ingest_run_id string, _ingest_load_ts timestamp_ntz, _ingest_load_type string, _ingest_source_table string""",
    "landing_file": LISTING_SCHEMA,
    "erasure_request": "request_id bigint, customer_id bigint, requested_at timestamp_ntz, channel string",
}

# File name of the manifests listed in ``landing_file``.
MANIFEST_NAME = "_metadata.json"


def _spec(
    table: str,
    pk_columns: str,
    watermark_column: str | None = None,
    num_partitions: int = 1,
) -> TableSpec:
    load_type = INCREMENTAL if watermark_column else FULL
    return TableSpec(
        TableName(CATALOG, SCHEMA, table),
        pk_columns,
        load_type,
        watermark_column,
        num_partitions,
    )


CUSTOMERS = _spec("fuel_customer", "customer_id", "modified_date", 4)
TANKS = _spec("tank", "tank_id", "modified_date", 4)
ADDRESSES = _spec("customer_address", "customer_id,address_id", "modified_date", 4)
DELIVERY_LINES = _spec(
    "delivery_line_item", "delivery_id,line_number", "modified_date", 4
)
READINGS = _spec(
    "tank_reading", "tank_id,sensor_id,reading_timestamp", "reading_timestamp", 8
)
PRODUCTS = _spec("product_catalog", "product_id")
ROUTES = _spec("delivery_route", "route_id")
PRICES = _spec("price_tier", "product_id,tier_code,effective_date")

SOURCE_TABLES = (
    CUSTOMERS,
    TANKS,
    ADDRESSES,
    DELIVERY_LINES,
    READINGS,
    PRODUCTS,
    ROUTES,
    PRICES,
)
TABLES_WITH_HISTORY = (TANKS, ADDRESSES, DELIVERY_LINES, READINGS)
SCHEDULED_TABLES = (CUSTOMERS, TANKS, ADDRESSES, READINGS, PRODUCTS, ROUTES)

# In addition to the company-wide schema, each district has a customer table in its own schema.
DISTRICT_CUSTOMERS = SharedTable(
    CATALOG, "fuel_customer", "district", "customer_id", "modified_date"
)

# Maximum clock skew allowed before a change timestamp counts as future-dated.
CLOCK_TOLERANCE = timedelta(hours=24)

# Customer attributes that downstream tables store and track for changes.
CUSTOMER_ATTRIBUTES = [
    "customer_name",
    "account_type",
    "tier_code",
    "credit_limit",
    "is_active",
]


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an entire table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))
