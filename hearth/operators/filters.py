"""Row filters and audits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.time import ColumnOrName, _col

# State texts that mean "no reading": the recorder writes these instead of a
# value, and NULL means the same.
STATE_SENTINELS = ("", "unknown", "unavailable", "backed_up")


def is_sentinel(state: ColumnOrName, sentinels: Iterable[str] = STATE_SENTINELS) -> Column:
    """True for NULL or one of the sentinel texts (exact, case-sensitive)."""
    c = _col(state)
    return c.isNull() | c.isin(list(sentinels))


def not_equal_keep_null(col: ColumnOrName, values: Iterable) -> Column:
    """AND of ``!=`` tests that keeps missing values (as a pandas mask does)."""
    cond = F.lit(True)
    for v in values:
        cond = cond & ~_col(col).eqNullSafe(F.lit(v))
    return cond


def outside_allow_list(col: ColumnOrName, allowed: Iterable) -> Column:
    """True when the value is missing or not in ``allowed``."""
    return ~F.coalesce(_col(col).isin(list(allowed)), F.lit(False))
