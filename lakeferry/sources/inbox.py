"""Streaming reads of inbox directories that receive Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.operators.search import count_earlier
from lakeferry.operators.watermark import to_utc_timestamp
from lakeferry.storage.location import Location

MAX_BYTES_PER_BATCH = 256 << 30

# By default, Spark skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_DELIVERY_COLUMN = "lakeferry_delivery"


def read_inbox(
    folder: Location,
    schema: StructType | str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream all Parquet files that arrive under ``folder``, regardless of age, using the given schema."""
    folder.create_folder()
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_bytes_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return (
        folder.spark.readStream.schema(schema).options(**options).parquet(folder.path)
    )


class TableReplay:
    """Replays a stored table into an inbox in arrival order, in batches of roughly equal size.

    Use it to backfill a streaming job with a table's history before switching to the live feed.
    """

    def __init__(
        self, df: DataFrame, arrival_column: str, folder: Location, num_batches: int
    ) -> None:
        self._rows = df
        self._outbox = folder / "outbox"
        self._inbox = folder / "inbox"
        arrival_ts = to_utc_timestamp(df, arrival_column)
        upper_bounds = df.agg(
            F.percentile_approx(
                arrival_ts, [i / num_batches for i in range(1, num_batches + 1)], 100
            )
        ).first()[0]
        batched_df = count_earlier(
            df, _DELIVERY_COLUMN, arrival_ts, (upper_bounds or [])[:-1]
        )
        batched_df.write.partitionBy(_DELIVERY_COLUMN).parquet(self._outbox.path)

    def stream(self) -> DataFrame:
        return read_inbox(self._inbox, self._rows.schema)

    def deliver(self, batch_index: int) -> None:
        """Move one batch (zero-based) into the inbox. An empty batch is written as a file with no rows."""
        staged_dir = self._outbox / f"{_DELIVERY_COLUMN}={batch_index}"
        target_dir = self._inbox / f"part-{batch_index}"
        if staged_dir.exists():
            staged_dir.move_to(target_dir)
        else:
            self._rows.limit(0).write.parquet(target_dir.path)
