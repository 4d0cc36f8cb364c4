"""Arithmetic that treats NaN as a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    return F.when(~F.isnan(value), as_column(value))


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(F.abs(value) < float("inf"), as_column(value))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def equals_flag(value: ColumnOrName, expected: object) -> Column:
    """Return 1 if the value equals ``expected`` and 0 otherwise, using null-safe equality."""
    return as_column(value).eqNullSafe(expected).cast("int")


def revenue(
    price: ColumnOrName = "entry_price", visits: ColumnOrName = "visit_count"
) -> Column:
    """Return entry price times visits, or null if either is missing."""
    return nan_to_null(as_column(price) * as_column(visits))
