"""Unions of tables that don't share all their columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_widening(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows of all tables, with the columns of any of them in the order in which
    they first appear; columns that a table lacks are NULL in its rows. Columns are
    matched by name, and numbers of different types take the wider one."""
    return reduce(lambda above, below: above.unionByName(below, allowMissingColumns=True), tables)
