"""Dropping lines that many documents share, such as menus and notices.

How many documents hold a line is kept in levelled runs: tables of line hashes
with their numbers of documents, each file sorted by hash. A batch of documents
leaves out the lines that the runs already know as common, by a merge anti-join,
and adds its own lines as a new run. When a level has several runs, they are
merged into one of the next level, so a line is written again only about once a
level, however many batches follow. Lines are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import written
from hearth.session import fresh_folder

MIN_DOCUMENTS = 10
BATCHES = 6
#: So many runs of a level are merged into one of the next.
RUNS_A_LEVEL = 3
_SPACE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Line hashes and in how many documents each was found.

    ``levels`` holds the paths of the runs, newest level first; pass them in again to
    go on with stored runs.
    """

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS,
                 levels: Iterable[Iterable[str]] = ()):
        self.spark, self.min_documents = spark, min_documents
        self.levels = [list(level) for level in levels]

    def common(self) -> DataFrame | None:
        """The lines (line) that a single run already found in enough documents."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return None
        return self.spark.read.parquet(*paths).where(F.col("documents") >= self.min_documents).select("line")

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``lines`` has one row (line) for each line of each document."""
        counted = lines.groupBy("line").agg(F.count("*").alias("documents"))
        common = self.common()
        if common is not None:
            counted = counted.join(common.hint("merge"), "line", "left_anti")
        self._store(counted, 0)
        level = 0
        while len(self.levels[level]) >= RUNS_A_LEVEL:
            self._merge([level], level + 1)
            level += 1

    def compact(self) -> None:
        """Merge all runs into one, after which ``common`` knows every common line."""
        if sum(map(len, self.levels)) > 1:
            self._merge(list(range(len(self.levels))), len(self.levels) - 1)

    def _merge(self, levels: list[int], into: int) -> None:
        paths = [path for level in levels for path in self.levels[level]]
        for level in levels:
            self.levels[level] = []
        merged = self.spark.read.parquet(*paths).groupBy("line").agg(F.sum("documents").alias("documents"))
        self._store(merged, into)

    def _store(self, counted: DataFrame, level: int) -> None:
        path = fresh_folder(self.spark, "line-run")
        counted.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)


def line_hash(line: Column | str) -> Column:
    """The hash of a line without white space at its ends and with A-Z lower-cased;
    null if nothing is left."""
    key = F.translate(F.btrim(line, F.lit(_SPACE)), _CAPITALS, _CAPITALS.lower())
    return F.when(key != "", F.xxhash64(key))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id",
                      text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """One row per row of ``docs``: its id, ``text`` without the lines that at least
    ``min_documents`` documents hold, ``n_lines`` before and ``n_dropped``.

    Lines end at line feeds. Null and empty texts are one empty line; lines of
    nothing but white space are never dropped. Repeated rows are documents of their
    own, and a document counts once for a line, however often it holds it.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    # What happens to a document depends on its text alone, so id and text hash
    # together stand for a row, also where ids are null or repeated.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.split(text, "\n").alias("lines"))
    hashed = texts.select("id", "text_hash", F.transform("lines", line_hash).alias("hashes"),
                          F.expr(f"pmod(text_hash, {batches})").alias("batch"))
    path = fresh_folder(spark, "line-hashes")
    hashed.write.partitionBy("batch").parquet(path)
    hashed = spark.read.schema(hashed.schema).parquet(path)

    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        lines = hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("hashes")).alias("line"))
        runs.add(lines.where("line is not null"))
    runs.compact()

    found = (hashed.select("id", "text_hash", F.posexplode("hashes").alias("at", "line"))
             .where("line is not null").join(runs.common(), "line", "left_semi"))
    dropped = written(found.groupBy("id", "text_hash").agg(F.collect_set("at").alias("dropped")), "common-lines")
    dropped = dropped.withColumnsRenamed({"id": "other_id", "text_hash": "other_hash"})
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1),
                          F.coalesce("dropped", F.array().cast("array<int>")))
    return (texts.join(dropped, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash")),
                       "left")
            .select("id", "lines", kept.alias("kept"))
            .select(F.col("id").alias(id_col),
                    F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` without their common lines, as checksums."""
    kept = drop_common_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
