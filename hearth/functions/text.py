"""Text expressions: entity labels, keys, address parts, pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.time import ColumnOrName, _col

# A run of letters or digits, or a run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"\A\s+|\s+\z", "")


def location_code(entity: ColumnOrName) -> Column:
    """Characters 8 and 9 of an entity id, upper-cased ('' when shorter)."""
    return F.upper(F.substring(_col(entity), 8, 2))


def nth_token(text: ColumnOrName, sep: str = "_", n: int = 2) -> Column:
    """The n-th ``sep``-separated field (1-based), or '' when absent."""
    return F.split_part(_col(text), F.lit(sep), F.lit(n))


def title_case(text: ColumnOrName) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest of the run; other characters stay as they are.

    ``heat-PUMP`` gives ``Heat-Pump`` (Spark's ``initcap`` only splits on
    spaces and would give ``Heat-pump``).
    """
    pieces = F.regexp_extract_all(_col(text), F.lit(_WORD_OR_GAP), 0)
    return F.when(_col(text).isNull(), None).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))


def compose_key(*parts: ColumnOrName) -> Column:
    """Concatenate parts as text; any missing part makes the key missing."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def address_part(text: ColumnOrName, index: int, strip: bool = True) -> Column:
    """Field ``index`` of a comma-separated text (1-based; negative counts from
    the end); NULL when there are too few fields."""
    part = F.try_element_at(F.split(_col(text), ","), F.lit(index))
    return F.trim(part) if strip else part


def like_ci(text: ColumnOrName, pattern: str) -> Column:
    """Case-insensitive SQL LIKE: '%' any run, '_' any one character."""
    return F.lower(_col(text)).like(pattern.lower())
