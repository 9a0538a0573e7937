"""Derived Parquet tables with atomic overwrites and upserts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.names import quoted
from lakeferry.operators.joins import union_all
from lakeferry.storage.location import Location
from lakeferry.storage.series import SequentialFileLog
from lakeferry.storage.widening import is_readable_as

MergeFunction = Callable[[DataFrame], DataFrame]

_SPLIT_COLUMN = "lakeferry_route"


@dataclass(frozen=True)
class _TableVersion:
    """Metadata for one table version. ``layers`` maps data folders, oldest first, to their sizes in bytes."""

    number: int
    last_batch: int | None
    schema: dict | None
    layers: dict[str, int]


_EMPTY_VERSION = _TableVersion(0, None, None, {})


class StoredTable:
    """A versioned, merge-on-read table of immutable Parquet folders (layers). Assumes a single writer.

    A write becomes visible once a small version file references its folder, so a crash at any point
    leaves the previous version readable. Nothing is overwritten or deleted.

    ``merge`` must reduce any set of rows to one per key, preserve the columns and be independent of
    row order; without it, rows are simply appended. An upsert writes only its own merged rows, and
    layers are merged on read. Layers are compacted once the newer ones together reach the size of an
    older one, which keeps the layer count and write amplification logarithmic in the table size. They
    are also compacted when a column changes to a type that the older files can't be read as.
    """

    def __init__(self, folder: Location, merge: MergeFunction | None = None) -> None:
        self.folder = folder
        self._merge = merge or (lambda df: df)
        self._versions = SequentialFileLog(folder / "versions", ".json")

    def exists(self) -> bool:
        return self._current().number > 0

    def last_batch(self) -> int | None:
        return self._current().last_batch

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been applied."""
        last_batch = self.last_batch()
        return last_batch is not None and batch_id <= last_batch

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current version. ``key_filter`` runs before the merge and must keep or drop all rows of a key."""
        version = self._current()
        if version is _EMPTY_VERSION:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        df = self._scan(version, list(version.layers))
        df = key_filter(df) if key_filter else df
        return self._merge(df) if len(version.layers) > 1 else df

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the table read back from storage."""
        version = self._current()
        layer = self._new_layer()
        df.write.partitionBy(*partition_by).parquet(layer.path)
        self._commit(version, version.last_batch, df.schema, [], layer)
        return self.read()

    def replace_with_files(self, source_folder: Location, schema: StructType) -> None:
        """Replace the table's contents by moving in a Parquet folder. If Spark wrote no folder, the table is empty."""
        version = self._current()
        layer = self._new_layer()
        if source_folder.exists():
            source_folder.move_to(layer)
        else:
            layer.create_folder()
        self._commit(version, version.last_batch, schema, [], layer)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``df`` into the table. With increasing batch IDs, replayed batches are skipped."""
        version = self._current()
        if (
            None not in (batch_id, version.last_batch)
            and batch_id <= version.last_batch
        ):
            return
        layer_names = list(version.layers)
        num_retained = _count_layers_to_keep(list(version.layers.values()))
        if layer_names:
            table_schema = StructType.fromJson(version.schema)
            if not is_readable_as(table_schema, df.schema) and not is_readable_as(
                df.schema, table_schema
            ):
                num_retained = 0
            # Even with no layers to compact, the union preserves table columns that are missing from the batch.
            df = self._scan(version, layer_names[num_retained:]).unionByName(
                df, allowMissingColumns=True
            )
        merged_df = self._merge(df)
        layer = self._new_layer()
        merged_df.write.parquet(layer.path)
        last_batch = version.last_batch if batch_id is None else batch_id
        self._commit(
            version, last_batch, merged_df.schema, layer_names[:num_retained], layer
        )

    def compact(self) -> DataFrame:
        """Compact all layers into one, so that reads skip the merge until the next upsert."""
        return self.replace(self.read())

    def data_folders(self) -> list[Location]:
        """List the plain Parquet folders that make up the current version."""
        return [self.folder / "data" / name for name in self._current().layers]

    def unused_folders(self) -> list[Location]:
        """List the folders used only by earlier versions or incomplete writes; a retention job may delete them."""
        active_layers = self._current().layers
        return [
            layer
            for layer in (self.folder / "data").children()
            if layer.name not in active_layers
        ]

    def _new_layer(self) -> Location:
        return self.folder / "data" / uuid.uuid4().hex

    def _scan(self, version: _TableVersion, layer_names: Sequence[str]) -> DataFrame:
        """Union the given layers without merging. Each is read separately because their partitioning may differ."""
        schema = StructType.fromJson(version.schema)
        reader = self.folder.spark.read.schema(schema)
        layer_dfs = [
            reader.parquet((self.folder / "data" / name).path) for name in layer_names
        ] or [reader.parquet()]
        # Restore the column order: Spark moves partition columns to the end, unless there are no rows.
        return union_all(layer_dfs).selectExpr(*map(quoted, schema.names))

    def _current(self) -> _TableVersion:
        version_number = self._versions.last()
        return (
            _TableVersion(**json.loads(self._versions.file(version_number).read_text()))
            if version_number
            else _EMPTY_VERSION
        )

    def _commit(
        self,
        base_version: _TableVersion,
        last_batch: int | None,
        schema: StructType,
        retained_layers: Sequence[str],
        layer: Location,
    ) -> None:
        layers = {name: base_version.layers[name] for name in retained_layers} | {
            layer.name: layer.size_bytes()
        }
        version = _TableVersion(
            base_version.number + 1, last_batch, schema.jsonValue(), layers
        )
        self._versions.file(version.number).write_text(json.dumps(asdict(version)))


def split_and_store(
    df: DataFrame,
    condition: Column,
    matched_table: StoredTable,
    unmatched_table: StoredTable,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Split ``df`` by ``condition``, replace both tables in a single pass, and return their union from storage.

    The columns in ``drop`` are used only to evaluate the condition and aren't stored.
    """
    routed_df = df.withColumn(_SPLIT_COLUMN, F.when(condition, 0).otherwise(1)).drop(
        *drop
    )
    with matched_table.folder.staging() as staging_folder:
        routed_df.write.partitionBy(_SPLIT_COLUMN).parquet(staging_folder.path)
        for partition_value, table in enumerate((matched_table, unmatched_table)):
            table.replace_with_files(
                staging_folder / f"{_SPLIT_COLUMN}={partition_value}",
                df.drop(*drop).schema,
            )
    return matched_table.read().unionByName(unmatched_table.read())


def _count_layers_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest layers that are each still larger than all newer layers combined."""
    return next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(sizes),
    )
