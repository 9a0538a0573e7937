"""List the files under a landing root as a DataFrame, the input to data lake audits."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lakeferry.functions.times import timestamp_as_utc
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.layout import INCREMENTS_FOLDER, SNAPSHOT_FOLDER
from lakeferry.storage.location import Location
from lakeferry.storage.manifest import MANIFEST_FILE

LISTING_COLUMNS = {
    "file_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
    "file_text": "string",
}
LISTING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LISTING_COLUMNS.items()
)


def list_landing_files(root: Location) -> DataFrame:
    """List all non-hidden, non-empty files under ``root``, plus manifests with their text. Data files are not opened.

    Paths are prefixed with the root as given, matching the paths in the ledger. For a lake with many
    millions of files, the object store's inventory report is a cheaper source for the same listing.
    """
    spark = root.spark
    path_col = F.concat(
        F.lit(root.path), F.substr("path", F.lit(len(root.qualified_path()) + 1))
    )

    def list_files(pattern: str, text_col: Column) -> DataFrame:
        try:
            files_df = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(pattern)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_local_dataframe(spark, LISTING_SCHEMA)
        modified_at = timestamp_as_utc(F.col("modificationTime"), TimestampType())
        return files_df.select(
            path_col, "length", modified_at, text_col.cast("string")
        ).toDF(*LISTING_COLUMNS)

    batch_folder_glob = f"{root.path}/*/*/{{{SNAPSHOT_FOLDER},{INCREMENTS_FOLDER}/*/*}}"
    return list_files(root.path, F.lit(None)).unionByName(
        list_files(f"{batch_folder_glob}/{MANIFEST_FILE}", F.col("content"))
    )
