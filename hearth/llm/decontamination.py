"""Benchmark decontamination: documents that hold passages of test items.

A test phrase is ``window`` consecutive words of an item, or the whole item if
it is shorter. Each shard of documents (a few megabytes of text that one task
holds) gets an FM-index, all phrases are searched in it backwards, and the
words that they cover are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.llm.fm_index import FMIndex
from hearth.llm.words import ALPHANUMERIC, find_words, slices, text_bytes

WINDOW = 13
#: Test items are sent to the tasks in blocks of at most about so many bytes of text.
BLOCK_BYTES = 32 << 20
_FOUND = ("n_words long, n_hit long, spans array<struct<first_word:long, end_word:long, start:long, end:long>>, "
          "items array<string>")
_BITS = np.uint64(44)


def _runs(mask: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values; none runs over a row's end."""
    begins, closes = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    closes[:-1] &= ~mask[1:]
    filled = np.diff(rows) > 0
    first, last = rows[:-1][filled], rows[1:][filled] - 1
    begins[first], closes[last] = mask[first], mask[last]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, so many as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass
class Phrases:
    """The phrases of some test items, ready for searching."""

    names: list[str | None]
    vocabulary: np.ndarray
    known: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Phrases:
        """``items`` has the columns name and text."""
        words = find_words(items["text"].combine_chunks(), ALPHANUMERIC)
        vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        known = np.zeros(1 << 20, bool)
        known[vocabulary >> _BITS] = True
        sizes = np.diff(words.rows)
        counts = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        return cls(items["name"].to_pylist(), vocabulary, known, symbols + 1, _spread(words.rows[:-1], counts),
                   np.repeat(np.minimum(sizes, window), counts), np.repeat(np.arange(len(sizes)), counts))

    def occurrences(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases occur among documents' words: first word, number of
        words and the number of the distinct phrase, and for each phrase that
        number (-1: it doesn't occur)."""
        none = np.zeros(0, np.int64)
        distinct = np.full(len(self.starts), -1)
        if not len(self.starts) or not len(hashes):
            return none, none, none, distinct
        # Only stretches of words that all occur in phrases can hold one, so the
        # index has these stretches as its strings.
        symbols = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.known[hashes >> _BITS])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[maybe]
        symbols[maybe[same]] = at[same] + 1
        begins, ends = _runs(symbols > 0, rows)
        long_enough = ends - begins >= self.lengths.min()
        begins, sizes = begins[long_enough], (ends - begins)[long_enough] + 1
        if not len(begins):
            return none, none, none, distinct
        word = _spread(begins, sizes)
        text = symbols[np.minimum(word, len(symbols) - 1)]
        text[np.cumsum(sizes) - 1] = 0
        index = FMIndex(text, len(self.vocabulary))
        low, high = index.search(self.symbols, self.starts, self.lengths)
        found = np.flatnonzero(high > low)
        # Equal phrases of several items end in the same rows: each is located once.
        _, first, number = np.unique(low[found] * (int(self.lengths.max()) + 1) + self.lengths[found],
                                     return_index=True, return_inverse=True)
        distinct[found] = number
        once = found[first]
        counts = high[once] - low[once]
        return (word[index.locate(_spread(low[once], counts))], np.repeat(self.lengths[once], counts),
                np.repeat(np.arange(len(once)), counts), distinct)

    def items_by_row(self, row: np.ndarray, number: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a document's row and an item that has a phrase in it."""
        pairs = np.unique(np.stack([row, number]), axis=1)
        owned = np.flatnonzero(distinct >= 0)
        owned = owned[np.argsort(distinct[owned], kind="stable")]
        begins = np.searchsorted(distinct[owned], np.arange(len(owned) + 1))
        counts = begins[pairs[1] + 1] - begins[pairs[1]]
        items = self.items[owned[_spread(begins[pairs[1]], counts)]]
        pairs = np.unique(np.stack([np.repeat(pairs[0], counts), items]), axis=1)
        return pairs[0], pairs[1]


def _search(batch: pa.RecordBatch, text: str, phrases: Phrases) -> list[pa.Array]:
    """The found columns of one shard, joined to those of earlier blocks of items."""
    column = batch.column(text)
    words = find_words(column, ALPHANUMERIC)
    starts, lengths, number, distinct = phrases.occurrences(words.hashes, words.rows)
    spans, items = batch.column("spans"), batch.column("items")
    earlier = spans.flatten()
    row_of = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + lengths, -1)
    if len(earlier):
        np.add.at(cover, words.rows[row_of] + earlier.field("first_word").to_numpy(), 1)
        np.add.at(cover, words.rows[row_of] + earlier.field("end_word").to_numpy(), -1)
    hit = np.cumsum(cover[:-1]) > 0
    first, end = _runs(hit, words.rows)
    row = np.searchsorted(words.rows, first, "right") - 1
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.rows])
    if len(first):
        data, offsets = text_bytes(column)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        begin = characters[offsets[row]]
        places = [characters[words.starts[first]] - begin, characters[words.ends[end - 1]] - begin]
    else:
        places = [first, end]
    made = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (first - words.rows[row], end - words.rows[row], *places)],
        ["first_word", "end_word", "start", "end"])
    names = [[] if x is None else x for x in items.to_pylist()]
    if len(starts):
        hit_rows, hit_items = phrases.items_by_row(np.searchsorted(words.rows, starts, "right") - 1, number, distinct)
        for r, k in zip(hit_rows.tolist(), hit_items.tolist()):
            if phrases.names[k] is not None:
                names[r].append(phrases.names[k])
    return [pa.array(np.diff(words.rows), pa.int64()), pa.array(n_hit, pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32()), made),
            pa.array([sorted(set(x)) for x in names], pa.list_(pa.string()))]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[pa.Table]:
    """The test items in blocks that the driver and every task can hold."""
    items = benchmark.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).toArrow()


def with_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``row`` (the row of ``docs``) and what its text shares with the test items:
    ``n_words``, ``n_hit`` (words inside any phrase's occurrence), ``spans``
    (these words merged, with their places in words and characters) and
    ``items`` (ids as text, sorted).

    A null text has no words, a null or empty item no phrase. An item without
    an id covers words but isn't listed; items with the same id count as one.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    rows = docs.toDF(*names).selectExpr(
        "*", "0L AS n_words", "0L AS n_hit",
        "CAST(array() AS array<struct<first_word:long, end_word:long, start:long, end:long>>) AS spans",
        "CAST(array() AS array<string>) AS items")
    schema = StructType(rows.schema.fields[:len(names)] + StructType.fromDDL(_FOUND).fields)
    for items in _blocks(benchmark, item_col, item_text_col):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of(items, window))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                found = _search(batch, text, phrases.value)
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *found], batch.schema.names)

        rows = rows.mapInArrow(search, schema)
    return rows.select(F.struct(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)]).alias("row"),
                       "n_words", "n_hit", "spans", "items")


def is_contaminated():
    """Whether at least a twentieth of a document's words are inside test phrases."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """``docs`` without the contaminated documents."""
    return with_contamination(docs, benchmark, **columns).where(~is_contaminated()).select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """What every document below ``root`` shares with the benchmark there."""
    found = with_contamination(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                               spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
