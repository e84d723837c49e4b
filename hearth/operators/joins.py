"""Join helpers with explicit size reasoning.

``broadcast`` is only ever applied to a side whose row count is bounded by a
caller-supplied list (ids, allow-lists, deny-lists) or by a key that the
source promises to be unique within such a list. Every other join is left to
the optimizer, where adaptive execution picks broadcast or sort-merge from
measured sizes at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Up to this many rows a lookup table is broadcast; a longer one is joined by
# whatever way Spark picks from its size.
BROADCAST_ROWS = 100_000


def literal_table(spark: SparkSession, rows: Sequence, schema: str | StructType) -> DataFrame:
    """A lookup table from a caller-supplied list, whose length is its size."""
    return bounded_broadcast(spark.createDataFrame(list(rows), schema), len(rows))


def bounded_broadcast(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast a side whose row count is known to be at most ``bound``, if
    that is few enough."""
    if bound > BROADCAST_ROWS:
        return df
    return F.broadcast(df)


def replace_rows(df: DataFrame, fixes: DataFrame, key: str) -> DataFrame:
    """Replace whole records by key: rows of ``df`` whose key has a fix are
    swapped for the fix row; fixes for absent keys are ignored."""
    kept = df.join(fixes.select(key), key, "left_anti")
    replaced = fixes.join(df.select(key).distinct(), key, "left_semi")
    return kept.unionByName(replaced.select(*df.columns))


def patch_column(df: DataFrame, fixes: DataFrame, key: str, col: str) -> DataFrame:
    """Override one field on the rows listed in ``fixes`` (key, col); a listed
    key takes the fix value even when that value is NULL."""
    patch = (fixes.select(F.col(key), F.col(col).alias("_patch"), F.lit(True).alias("_patched"))
                  .dropDuplicates([key]))
    return (df.join(patch, key, "left")
              .withColumn(col, F.when(F.col("_patched"), F.col("_patch")).otherwise(F.col(col)))
              .select(*df.columns))
