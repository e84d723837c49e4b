"""SimHash near-duplicates, found by pigeonring chains.

A text's fingerprint has 64 bits: bit i is 1 when more than half of the
XXH64 hashes of its word shingles have it. Texts link when their fingerprints
differ in few bits, and a group is everything that links reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import connected_components, written

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text. Words end at ASCII white space and A-Z are
    lower-cased; fewer words than a shingle form one shingle, none give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = sum(np.unpackbits(hashes[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(of, f"id {kind}, fingerprint long")


def _turned(value: Column, left: int) -> Column:
    """``value`` with its 64 bits turned round by ``left`` places."""
    return value if left % 64 == 0 else F.shiftleft(value, left).bitwiseOR(F.shiftrightunsigned(value, 64 - left))


def _probes(start: int, widths: list[int], key: Column) -> Column:
    """The heads that a fingerprint at most one bit away in the second segment has."""
    bits = F.array(*[F.lit(x).cast("long") for x in (0, *(1 << j for j in range(widths[1])))])
    return F.transform(bits, lambda bit: F.struct(F.lit(start).alias("start"), key.bitwiseXOR(bit).alias("head")))


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints at ``max_distance`` bits or
    fewer; each pair may come more than once.

    The 64 bits form a ring of ``max_distance + 1`` segments. If two
    fingerprints differ in no more bits than that, some segment starts a chain
    in which the first l segments together differ in at most l - 1 bits, for
    every l. Rows meet only on the first two segments of such a chain (equal in
    the first, at most one bit apart in the second), which is an equality once
    one side lists that bit; the longer chains and the whole distance are
    checked on the pairs that meet. With the usual distance of 3 a key has 32
    bits, so unrelated fingerprints rarely meet even among billions.
    """
    n = max_distance + 1
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be from 1 to 15")
    edges = [64 * k // n for k in range(n + 1)]
    value, starts = F.col("fingerprint"), []
    for k in range(n):
        widths = [edges[(k + j) % n + 1] - edges[(k + j) % n] for j in range(n)]
        head = sum(widths[:2])
        starts.append((k, widths, F.shiftrightunsigned(_turned(value, edges[k]), 64 - head)))
    own = F.explode(F.array(*[F.struct(F.lit(k).alias("start"), key.alias("head"))
                              for k, _, key in starts]))
    probes = F.explode(F.flatten(F.array(*[_probes(*start) for start in starts])))
    left = prints.select(value.alias("a"), probes.alias("key")).select("a", "key.*")
    right = prints.select(value.alias("b"), own.alias("key")).select("b", "key.*")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(True)
    for k, widths, _ in starts:
        turned, within = _turned(differ, edges[k]), F.lit(True)
        for length in range(3, n):
            within &= F.bit_count(F.shiftrightunsigned(turned, 64 - sum(widths[:length]))) < length
        chain &= (F.col("start") != k) | within
    return (left.join(right, ["start", "head"])
            .where((F.col("a") < F.col("b")) & chain & (F.bit_count(differ) <= max_distance))
            .select("a", "b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest id in its group.

    Null and empty texts have fingerprint zero and group like any other. Equal
    fingerprints are compared once, however many texts have them. A null id is
    never a group's smallest unless the whole group has none. Repeated rows
    stay repeated.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    reached = connected_components(close_pairs(classes, max_distance))
    groups = (classes.join(reached, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents below ``root``."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
