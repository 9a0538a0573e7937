"""Built-in jobs that create curated tables from the landed customer batches and the ERP source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.curation.changes import (
    build_change_feed,
    diff_tables,
    build_scd2_history,
)
from lakeferry.curation.compact import compact_by_date
from lakeferry.curation.links import resolve_links
from lakeferry.curation.merge import (
    UpsertedTable,
    flag_deleted,
    merge_landed_table,
    merge_latest_records,
    get_table_as_of,
)
from lakeferry.functions.times import utc_literal
from lakeferry.ingest.load import ingest_full, ingest_incremental
from lakeferry.ingest.replay import Replay, build_numbered_runs
from lakeferry.model import TableSpec
from lakeferry.operators.as_of import as_of_join
from lakeferry.operators.audit import (
    AUDIT_COLUMNS,
    LOAD_TS,
    RUN_ID,
    SOURCE_TABLE,
    with_ingestion_date,
)
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.joins import lookup, union_all
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.watermark import count_rows
from lakeferry.session import new_workspace, run_concurrently
from lakeferry.sources.history import current_rows, snapshot_as_of
from lakeferry.storage.stored_table import StoredTable

ADDRESS_ATTRIBUTES = [
    "address_kind",
    "street",
    "postal_code",
    "route_id",
    "access_notes",
]

# Two load dates, three weeks apart, used by the comparisons below.
EARLIER = erp.LOAD_DATES[0]
LATER = erp.LOAD_DATES[2]


def read_committed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed customers, excluding rows from failed or crashed runs."""
    return with_ingestion_date(_read_committed_customers(spark, data_dir))


def merge_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest committed record for each customer."""
    merged_df = merge_latest_records(
        _read_committed_customers(spark, data_dir), erp.CUSTOMERS.keys, "modified_date"
    )
    return StoredTable(new_workspace(spark, "customers")).replace(merged_df)


def flag_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged customers and flag hard deletes in the source, which watermark loads cannot detect."""
    committed_df = _read_committed_customers(spark, data_dir)
    committed_df = committed_df.select(
        "customer_id", *erp.CUSTOMER_ATTRIBUTES, "modified_date", LOAD_TS, RUN_ID
    )
    flagged_df = flag_deleted(
        committed_df,
        erp.read(spark, data_dir, "fuel_customer"),
        erp.CUSTOMERS.keys,
        "modified_date",
    )
    return StoredTable(new_workspace(spark, "customers")).replace(
        flagged_df.drop(LOAD_TS, RUN_ID)
    )


def read_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the customer table from the batches loaded as of 21 March."""
    committed_df = _read_committed_customers(spark, data_dir)
    committed_df = committed_df.select(
        "customer_id", *erp.CUSTOMER_ATTRIBUTES, "modified_date", *AUDIT_COLUMNS
    )
    return get_table_as_of(committed_df, erp.CUSTOMERS.keys, LATER)


def build_type2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each customer's name, type, tier, limit and status."""
    committed_df = _read_committed_customers(spark, data_dir)
    history_df = build_scd2_history(
        committed_df, erp.CUSTOMERS.keys, erp.CUSTOMER_ATTRIBUTES, "modified_date"
    )
    return StoredTable(new_workspace(spark, "history")).replace(history_df)


def column_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to customer attributes and email addresses between consecutive committed runs."""
    tracked_columns = {name: F.col(name) for name in erp.CUSTOMER_ATTRIBUTES} | {
        "email": F.col("contact.email")
    }
    return build_change_feed(
        _read_committed_customers(spark, data_dir), erp.CUSTOMERS.keys, tracked_columns
    )


def compact_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the committed customer increments by ingestion date and summarize the result by date and source."""
    compacted_df = compact_by_date(
        _read_committed_customers(spark, data_dir),
        StoredTable(new_workspace(spark, "compacted")),
    )
    return compacted_df.groupBy("ingestion_date", SOURCE_TABLE).agg(
        count_rows().alias("row_count"),
        F.count_distinct(RUN_ID).alias("run_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.max("modified_date").alias("max_modified_date"),
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inserts, updates and deletes between the 1 March and 21 March address snapshots."""
    addresses_df = erp.read(spark, data_dir, "customer_address")
    old_df = snapshot_as_of(addresses_df, EARLIER)
    new_df = snapshot_as_of(addresses_df, LATER)
    return diff_tables(
        old_df, new_df, erp.ADDRESSES.keys, ADDRESS_ATTRIBUTES, prefer="row_start"
    )


def upsert_increments_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a full snapshot of the address table, then upsert each increment as it lands."""
    replay = Replay.start(spark, data_dir)
    spec = erp.ADDRESSES
    table = UpsertedTable(
        new_workspace(spark, "addresses"), spec.keys, prefer=["row_start"]
    )
    for index, run in enumerate(build_numbered_runs(erp.LOAD_DATES)):
        ingest_fn = ingest_incremental if index else ingest_full
        ingest_fn(replay.lake, replay.source, spec, run)
        table.apply(replay.landed(spec, run.run_id))
    return table.read().drop(*AUDIT_COLUMNS)


def merge_by_recorded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four tables twice, merge each on the primary key in its manifest, and count the rows retained per run."""
    replay = Replay.start(spark, data_dir)
    merged_root = new_workspace(spark, "merged")

    def ingest_and_merge(spec: TableSpec) -> DataFrame:
        results = [
            ingest_incremental(replay.lake, replay.source, spec, run)
            for run in build_numbered_runs([EARLIER, LATER])
        ]
        if any(result.rows_loaded for result in results):
            merged_df = merge_landed_table(
                replay.lake, spec.name, StoredTable(merged_root / spec.name.table)
            )
        else:
            merged_df = replay.landed(spec)
        return merged_df.select(
            F.lit(spec.name.table).alias("source_table"), F.col(RUN_ID).alias("run_id")
        )

    retained_df = union_all(
        run_concurrently(spark, ingest_and_merge, erp.TABLES_WITH_HISTORY)
    )
    counts_df = retained_df.groupBy("source_table", "run_id").agg(
        count_rows().alias("surviving_rows")
    )
    runs_df = replay.lake.ledger.read().select(
        "source_table", "run_id", F.col("rows_loaded").alias("landed_rows")
    )
    return runs_df.join(counts_df, ["source_table", "run_id"], "left").fillna(
        {"surviving_rows": 0}
    )


def resolve_merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer to its surviving record, so merged customers can be consolidated under one key."""
    customers_df = erp.read(spark, data_dir, "fuel_customer")
    return resolve_links(
        customers_df, "customer_id", "merged_into_id", new_workspace(spark, "links")
    )


def price_lines_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current delivery line to the list price for its product and tier as of the delivery date."""
    line_columns = [
        "delivery_id",
        "line_number",
        "product_id",
        "tier_code",
        "delivered_at",
        "quantity",
    ]
    lines_df = current_rows(erp.read(spark, data_dir, "delivery_line_item")).select(
        line_columns
    )
    prices_df = erp.read(spark, data_dir, "price_tier")
    priced_df = as_of_join(
        lines_df,
        prices_df,
        ["product_id", "tier_code"],
        F.col("delivered_at").cast("date"),
        "effective_date",
    )
    products_df = erp.read(spark, data_dir, "product_catalog").select(
        "product_id", "product_name"
    )
    list_amount = (F.col("quantity") * F.col("list_price")).alias("list_amount")
    return lookup(priced_df, products_df, ["product_id"]).select(
        *line_columns, "product_name", "effective_date", "list_price", list_amount
    )


def readings_with_tank_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its tank's owner and capacity as of the reading timestamp."""
    readings_df = erp.read(spark, data_dir, "tank_reading").select(
        *erp.READINGS.keys, "level_pct"
    )
    version_columns = ["version_start", "customer_id", "capacity_gal"]
    versions_df = erp.read(spark, data_dir, "tank").withColumnRenamed(
        "row_start", "version_start"
    )
    reading_ts = F.col("reading_timestamp")
    matched_df = as_of_join(
        readings_df,
        versions_df.select("tank_id", *version_columns, "row_end"),
        ["tank_id"],
        reading_ts,
        "version_start",
    )
    is_effective = F.col("row_end").isNull() | (F.col("row_end") > reading_ts)
    return matched_df.select(
        *readings_df.columns,
        *(F.when(is_effective, F.col(name)).alias(name) for name in version_columns),
    )


def latest_tank_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current tank with its customer and latest valid fill level."""
    tanks_df = current_rows(erp.read(spark, data_dir, "tank")).select(
        "tank_id", "customer_id", "capacity_gal", "row_start"
    )
    tanks_df = latest_per_key(tanks_df, ["tank_id"], ["row_start"]).drop("row_start")
    order_by = ["reading_timestamp", "row_start", "level_pct"]
    valid_readings_df = erp.read(spark, data_dir, "tank_reading").where(
        (F.col("reading_timestamp") <= utc_literal(erp.EXPORTED_AT))
        & F.col("level_pct").between(0, 100)
    )
    levels_df = latest_per_key(
        valid_readings_df.select("tank_id", *order_by), ["tank_id"], order_by
    )
    customers_df = erp.read(spark, data_dir, "fuel_customer").select(
        "customer_id", "customer_name"
    )
    return lookup(
        tanks_df.join(levels_df, "tank_id", "left"), customers_df, ["customer_id"]
    ).select(
        "tank_id",
        "customer_id",
        "customer_name",
        "capacity_gal",
        "reading_timestamp",
        "level_pct",
    )


def _read_committed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_committed_rows(
        erp.read(spark, data_dir, "landed_customer"),
        erp.read(spark, data_dir, "ingestion_ledger"),
    )
