"""Writers for backups and refreshed tables.

Plain Parquet folders have no transactions, and overwriting a folder that the
same plan reads destroys it. So tables written here follow two rules:

* appends only add files (``append_rows``, ``append_new_rows``);
* a replacement is written as a new version folder next to the old one
  (``<root>/v000002`` after ``<root>/v000001``), and readers take the newest
  version that finished writing. Old versions are left for retention jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

_VERSION_PREFIX = "v"
_DONE_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _versions(spark: SparkSession, root: str, unfinished: bool = False) -> list[int]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _DONE_MARKER)
            if unfinished or fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def finished_folders(spark: SparkSession, root: str, unfinished: bool = False) -> list[str]:
    """Names of the numbered folders below ``root`` whose write has finished, in order."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    folders = [s.getPath() for s in fs.listStatus(jpath) if s.isDirectory() and s.getPath().getName()[:1].isdigit()]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(f.getName() for f in folders if unfinished or fs.exists(marker(f, _DONE_MARKER)))


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{version:06d}"


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = _versions(spark, root)
    return _version_path(root, versions[-1]) if versions else None


def read_versioned(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest finished version of the table at ``root``, or None."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; the previous
    version stays readable until this one has finished."""
    # A write that failed has left its folder behind, and its number is taken.
    taken = _versions(df.sparkSession, root, unfinished=True)
    path = _version_path(root, (taken[-1] + 1) if taken else 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def append_rows(df: DataFrame, root: str) -> int:
    """Append every row of ``df`` to the current version (the first version
    when the table is new). Returns the number of rows appended."""
    spark = df.sparkSession
    # Kept (memory, then disk) between the count and the write so that the
    # job behind ``df`` runs once; a lost block is recomputed from lineage.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = df.count()
        path = current_version(spark, root)
        if path is None:
            replace_table(df, root)
        elif rows:
            df.write.mode("append").parquet(path)
        return rows
    finally:
        df.unpersist()


def not_yet_stored(df: DataFrame, stored: DataFrame | None, keys: Sequence[str] | None) -> DataFrame:
    """Rows of ``df`` whose key (NULLs equal) is not in ``stored``; with
    ``keys=None`` the whole row is the key. Repeats within ``df`` collapse."""
    keys = list(keys) if keys else list(df.columns)
    if stored is None:
        return df.dropDuplicates(keys) if keys == list(df.columns) else df
    right = stored.select(*keys).distinct()
    cond = [df[k].eqNullSafe(right[k]) for k in keys]
    out = df.join(right, cond, "left_anti")
    return out.dropDuplicates() if keys == list(df.columns) else out


def append_new_rows(df: DataFrame, root: str, keys: Sequence[str] | None = None,
                    within: Column | None = None) -> int:
    """Append only rows whose key is not stored yet, so that writing the same
    batch twice adds nothing. Returns the number of rows appended. ``within`` is a
    condition that all rows of ``df`` meet, such as their day: only stored rows that
    meet it are read for the comparison."""
    stored = read_versioned(df.sparkSession, root)
    if stored is not None and within is not None:
        stored = stored.where(within)
    return append_rows(not_yet_stored(df, stored, keys), root)


# ---------------------------------------------------------------- streams

_ATTEMPTS = "_attempts"


def commit_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch exactly once, in a folder for each value of
    ``partition_by`` if given.

    Rows are written to a private attempt folder and then renamed to
    ``<root>/batch=<id>``; a batch that is already there (a replay after a
    restart) is skipped. Readers see only whole batches, because Spark skips
    folders whose names start with an underscore. Returns whether this call
    committed the batch.
    """
    import uuid

    spark = df.sparkSession
    final = f"{root.rstrip('/')}/batch={batch_id}"
    if path_exists(spark, final):
        return False
    attempt = f"{root.rstrip('/')}/{_ATTEMPTS}/{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(attempt)
    fs, src = _fs(spark, attempt)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final)
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))


def add_batch(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append ``df`` as the next batch of the table at ``root``, whole or not at
    all, and return its rows as stored."""
    spark = df.sparkSession
    batches = committed_batches(spark, root)
    batch_id = batches[-1] + 1 if batches else 0
    if not commit_batch(df, root, batch_id, partition_by):
        raise RuntimeError(f"another run has added batch {batch_id} to {root}")
    return spark.read.schema(df.schema).parquet(f"{root.rstrip('/')}/batch={batch_id}").select(*df.columns)


def with_batches(landed: DataFrame, root: str) -> DataFrame:
    """A landed table together with the batches added to it at ``root``."""
    ids = committed_batches(landed.sparkSession, root)
    if not ids:
        return landed
    paths = [f"{root.rstrip('/')}/batch={b}" for b in ids]
    return landed.unionByName(landed.sparkSession.read.schema(landed.schema).parquet(*paths).select(*landed.columns))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and name[6:].isdigit():
            out.append(int(name[6:]))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """All committed micro-batches below ``root`` (only those with an id
    below ``before`` when given), without the batch column."""
    from pyspark.sql.types import StructType

    ids = [b for b in committed_batches(spark, root) if before is None or b < before]
    struct = StructType.fromDDL(schema)
    if not ids:
        return spark.createDataFrame([], struct)
    paths = [f"{root.rstrip('/')}/batch={b}" for b in ids]
    return spark.read.schema(struct).option("basePath", root).parquet(*paths).select(*struct.fieldNames())
