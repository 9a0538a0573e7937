"""Identifier quoting, and parsing of the key lists and partition counts in table lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_COUNT_PATTERN = "[0-9]{1,9}"


def quoted(name: str) -> str:
    """Quote ``name`` so that Spark parses it as a single identifier, even with special characters."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def parse_key_columns(pk_columns: Column) -> Column:
    """Split a comma-separated key list, trimming spaces and dropping empty entries."""
    keys = F.transform(
        F.split(F.coalesce(pk_columns, F.lit("")), ","), lambda key: F.trim(key)
    )
    return F.array_remove(keys, "")


def parse_slice_count(text: Column) -> Column:
    """Parse ``text`` as an unsigned integer of up to nine digits, returning null if it is invalid."""
    return F.regexp_extract(text, rf"\A *({SLICE_COUNT_PATTERN}) *\z", 1).try_cast(
        "int"
    )
