"""Column expressions for parsing the paths in a lake file listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.storage.layout import INCREMENTS_FOLDER

INCREMENT_MARKER = f"/{INCREMENTS_FOLDER}/"


def parent_folder(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
