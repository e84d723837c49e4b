"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.tables import written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
#: Documents of about the same length are drawn together: this many classes from one length to its double.
CLASSES_PER_DOUBLING = 8
DRAW_BITS = 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) of every document.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all sizes. No target is above ``most_repeats`` times its
    source's size: what a capped source leaves goes to the others by weight.
    Since sources cap in the order of size by weight, one running sum over the
    sources finds the level at which the rest share.
    """
    if share > most_repeats:
        raise ValueError("the sources can't give that share: it is above most_repeats")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row a source.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", most_repeats * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source that stays below its cap sets the level for all after it.
    shared = capped.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"),
                              F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"])
    return shared.select("source", "source_size", F.coalesce(
        F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def _marks(draws: DataFrame, seed: int, **targets) -> DataFrame:
    """One row per source and length class: ``source_size``, ``target``, the
    ``whole`` copies that each document gets, and the ``mark`` below which its draw
    brings one more.

    ``draws`` counts the documents ``n`` and their ``size`` by source, class and
    draw. The fraction of a source's documents is rounded along its classes in
    order of length, from a random start, so each document keeps the fraction as
    its chance while the words taken stay within a few documents of the target.
    """
    shares = written(source_targets(draws.select("source", "size"), **targets), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    classes = draws.groupBy("source", "length").agg(F.sum("n").alias("all"))
    classes = classes.join(shares.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    up_to = F.sum("all").over(Window.partitionBy("source").orderBy("length"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / float(1 << 53)
    part = rate - F.floor(rate)
    extra = F.floor(up_to * part + start) - F.floor((up_to - F.col("all")) * part + start)
    classes = classes.select(F.col("source").alias("of"), F.col("length").alias("class"), "source_size", "target",
                             F.floor(rate).alias("whole"), extra.alias("extra"))
    first = F.sum("n").over(Window.partitionBy("source", "length").orderBy("draw")) <= F.col("extra")
    return (draws.join(classes, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("class")))
            .withColumn("first", first).groupBy("of", "class", "source_size", "target", "whole")
            .agg(F.coalesce(F.max(F.when(F.col("first"), F.col("draw") + 1)), F.lit(0)).alias("mark")))


def taken(docs: DataFrame, keep: Sequence[str], seed: int = 17, id_col: str = "doc_id",
          source_col: str = "source", text_col: str = "text", **targets) -> DataFrame:
    """How often the mix takes each document: ``row`` (its ``keep`` columns),
    ``size``, ``source_size``, ``target`` and ``copies``.

    A document is taken as often as the whole part of target by source size,
    and once more with the fraction as probability. The draw hashes the seed,
    the id and the text, so reruns agree, and rows equal in both are drawn as
    one. A null source is a source of its own, a null text has no words, and
    documents of a source without words are taken once each.
    """
    size = word_count(F.col(text_col))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - DRAW_BITS)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw"))
    rows = rows.withColumn("length", F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_DOUBLING))
    draws = written(rows.groupBy("source", "length", "draw").agg(F.count("*").alias("n"), F.sum("size").alias("size")), "draws")
    # Written first, the few rows a source are a table of known size: Spark sends
    # it to all tasks where it is small, and the documents stay where they are.
    marks = written(_marks(draws, seed, **targets), "marks")
    return rows.join(marks, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("class"))).select(
        "row", "size", "source_size", "target", (F.col("whole") + (F.col("draw") < F.col("mark")).cast("long")).alias("copies"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each repeated as often as the mix
    takes it. Settings are those of ``taken`` and ``source_targets``."""
    rows = taken(docs, docs.columns, **settings).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document below ``root`` the mix takes."""
    rows = taken(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"])
    return rows.select("row.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
