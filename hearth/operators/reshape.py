"""Long/wide reshaping without leaving the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import nan_to_null


def unpivot_fields(df: DataFrame, ids: Sequence[str], fields: Sequence[str],
                   field_col: str = "field", value_col: str = "value",
                   drop_missing: bool = True) -> DataFrame:
    """One row per input row and field: ids, field name, value. NaN counts as
    missing; missing values are dropped unless ``drop_missing=False``.
    Narrow: no shuffle."""
    flat = df.select(*ids, *[nan_to_null(f).alias(f) for f in fields])
    long = flat.unpivot(list(ids), list(fields), field_col, value_col)
    return long.where(F.col(value_col).isNotNull()) if drop_missing else long


def pivot_mean(long: DataFrame, index: Sequence[str], field_col: str, value_col: str,
               fields: Sequence[str]) -> DataFrame:
    """One column per known field holding the mean of its values per index;
    duplicate cells are averaged. Conditional aggregation plans one shuffle
    where ``pivot`` would plan two."""
    aggs = [F.avg(F.when(F.col(field_col) == F.lit(f), F.col(value_col))).alias(f) for f in fields]
    return long.groupBy(*index).agg(*aggs)
