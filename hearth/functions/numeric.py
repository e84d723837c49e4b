"""Numeric text recognition and exact conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.time import ColumnOrName, _col

# Whole-text patterns. ``\A`` and ``\z`` anchor the entire string: Java's ``$``
# would also accept a trailing line break.
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Unsigned decimals from 0 to 150 inclusive, decided on the digits themselves
# so that no rounding can move a value across either end.
_ZERO_TO_150 = r"\A0*([0-9]{1,2}|1[0-4][0-9])(\.[0-9]+)?\z|\A0*150(\.0+)?\z"

EXACT = "decimal(28,18)"


def is_unsigned_decimal(text: ColumnOrName) -> Column:
    return F.coalesce(_col(text).rlike(UNSIGNED_DECIMAL), F.lit(False))


def is_signed_decimal(text: ColumnOrName) -> Column:
    return F.coalesce(_col(text).rlike(SIGNED_DECIMAL), F.lit(False))


def unsigned_within_0_150(text: ColumnOrName) -> Column:
    """For text already known to be an unsigned decimal: is it in [0, 150]?"""
    return F.coalesce(_col(text).rlike(_ZERO_TO_150), F.lit(False))


def nan_to_null(x: ColumnOrName) -> Column:
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def bar_score(high: ColumnOrName = "high", volume: ColumnOrName = "volume") -> Column:
    """Score used to choose among duplicate bars: high + volume (NaN as NULL)."""
    return nan_to_null(high) + nan_to_null(volume)
