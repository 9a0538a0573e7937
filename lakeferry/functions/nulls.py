"""Column expressions for null handling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.names import column


def any_null(column_names: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return reduce(or_, (column(name).isNull() for name in column_names))


def sum_or_zero(values: Column) -> Column:
    """Sum ``values``, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def fingerprint(column_names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the named columns. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(
        *(
            expr
            for name in column_names
            for expr in (column(name), column(name).isNull())
        )
    )
