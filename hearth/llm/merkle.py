"""Fixity audit of web archives: find damaged records by comparing hash trees.

A replica is a table of archive records: archive name, byte offset and bytes.
Its tree has the records' hashes at the bottom. Above them stand byte ranges of
an archive in order, each level ``FAN`` times as wide, then whole archives, then
groups of archives by the hash of their names, then the replica. Two replicas
are compared from the top, and only below nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.tables import written

RANGE_BYTES = 1 << 18
FAN = 32


def _levels(longest: int) -> int:
    """How many levels of ranges an archive of so many bytes needs up to one range."""
    levels, width = 1, RANGE_BYTES
    while width <= longest:
        levels, width = levels + 1, width * FAN
    return levels


def _keys(levels: int) -> list[Column]:
    """The node of a record on each level, from the whole replica down. A node's
    key holds that of its parent."""
    name = F.substring(F.sha2(F.coalesce("archive", F.lit("")), 256), 1, 4)
    archive = F.concat(name, F.lit("/"), F.coalesce("archive", F.lit("")))
    ranges = [F.concat_ws(":", archive, F.lit(k).cast("string"),
                          F.lpad(F.floor(F.coalesce("offset", F.lit(0)) / (RANGE_BYTES * FAN ** k)).cast("string"), 12, "0"))
              for k in reversed(range(levels))]
    return [F.lit("replica"), F.substring(name, 1, 2), name, *ranges]


def _tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """(node, parent, digest) of each level from the top, and last the records."""
    keys = _keys(levels)
    path = F.array(*keys)
    current = records.select("archive", "offset", "length", "digest", path.alias("path"))
    tree = [current.withColumn("parent", F.element_at("path", -1))]
    below = current.select("path", F.lpad(F.coalesce("offset", F.lit(0)).cast("string"), 20, "0").alias("place"),
                           F.concat_ws("|", F.col("offset").cast("string"), "length", "digest").alias("digest"))
    for _ in keys:
        # A node hashes its children in order: ranges by place, archives by name.
        merged = below.groupBy("path").agg(F.sha2(F.to_json(F.array_sort(F.collect_list(
            F.struct("place", "digest")))), 256).alias("digest"))
        level = written(merged.select(
            "path", "digest", F.element_at("path", -1).alias("node"),
            F.when(F.size("path") > 1, F.element_at("path", F.greatest(F.size("path") - 1, F.lit(1)))).alias("parent")),
            "merkle")
        tree.append(level)
        below = level.select(F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))).alias("path"),
                             F.col("node").alias("place"), "digest")
    return tree[::-1]


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records in which two replicas differ: ``archive``, ``offset``,
    ``first_length``, ``second_length`` and ``state``: changed, missing (from the
    second) or extra (only there).

    Both tables have the columns archive, offset and record. Null bytes differ
    from empty ones. A record that one replica holds several times must be there
    as often in the other, or it is reported as changed.
    """
    leaves = [written(x.select("archive", "offset", F.octet_length("record").alias("length"),
                               F.sha2("record", 256).alias("digest"))
                      .groupBy("archive", "offset").agg(
                          F.max("length").alias("length"), F.to_json(F.array_sort(F.collect_list(
                              F.coalesce("digest", F.lit("null"))))).alias("digest")), "fixity") for x in (first, second)]
    longest = max(x.agg(F.max("offset")).first()[0] or 0 for x in leaves)
    levels = _levels(longest)
    left, right = (_tree(x, levels) for x in leaves)
    differing = None
    for a, b in zip(left[:-1], right[:-1]):
        if differing is not None:
            a, b = (x.join(differing, x["parent"] == differing["differs"], "left_semi") for x in (a, b))
        a, b = a.select("node", F.col("digest").alias("a")), b.select("node", F.col("digest").alias("b"))
        # Written, so that the next level reads the few nodes found instead of finding them again.
        differing = written(a.join(b, "node", "full").where(~F.col("a").eqNullSafe(F.col("b")))
                            .select(F.col("node").alias("differs")), "differing")
    a, b = (x.join(differing, x["parent"] == differing["differs"], "left_semi") for x in (left[-1], right[-1]))
    same = a["archive"].eqNullSafe(b["archive"]) & a["offset"].eqNullSafe(b["offset"])
    return a.join(b, same, "full").where(~a["digest"].eqNullSafe(b["digest"])).select(
        F.coalesce(a["archive"], b["archive"]).alias("archive"), F.coalesce(a["offset"], b["offset"]).alias("offset"),
        a["length"].alias("first_length"), b["length"].alias("second_length"),
        F.when(b["digest"].isNull(), "missing").when(a["digest"].isNull(), "extra").otherwise("changed").alias("state"))
