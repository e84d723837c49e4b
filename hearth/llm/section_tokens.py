"""Token counts of fields and their lines, from one encoding of each document.

A document's fields are joined by newlines and encoded as one text, as a model
would read it. Each token covers a span of that text; a token belongs to the
line that holds the most of its bytes, and to the earlier one in a tie. A
newline is part of the line that it ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tokens import ENCODE_BYTES, encoder, tokenizer_path
from hearth.llm.words import slices, text_bytes

_SCHEMA = "field string, line long, start long, end long, n_tokens long, n_crossing long"


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens belong to each section, and how many of these reach into
    another. Tokens and sections both cover the same bytes without gaps."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    crossing = np.flatnonzero(last > first)
    most = np.zeros(len(crossing), np.int64)
    section, left = first[crossing], np.arange(len(crossing))
    while len(left):
        # The part of each crossing token in its next section, until none is left.
        token = crossing[left]
        begin = np.where(section > 0, section_ends[section - 1], 0)
        part = np.minimum(token_ends[token], section_ends[section]) - np.maximum(starts[token], begin)
        better = part > most[left]
        most[left[better]], owner[token[better]] = part[better], section[better]
        more = section < last[token]
        left, section = left[more], section[more] + 1
    counts = np.bincount(owner, minlength=len(section_ends))
    return counts, np.bincount(owner[crossing], minlength=len(section_ends))


def section_tokens(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """One row per line of each field of each document: id, ``field``, ``line``
    from 0, its characters ``start`` to ``end`` in the joined text, ``n_tokens`` and
    ``n_crossing``, the tokens among them that reach into another line.

    A null field counts as empty. Every field has at least one line, which is
    empty if the field is.
    """
    path, names = tokenizer or tokenizer_path(), list(fields)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in names]
    rows = docs.select(F.col(id_col).alias("id"), F.concat_ws("\n", *parts).alias("text"),
                       *(F.octet_length(x).cast("long").alias(f"size{k}") for k, x in enumerate(parts)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        lengths = encode.byte_lengths()
        for batch in slices(batches, "text", ENCODE_BYTES):
            column = batch.column("text")
            data, offsets = text_bytes(column)
            ids, _ = encode.encode(column)
            # Lines end after a newline, and the last one with its document.
            newline = np.flatnonzero(data == 0x0A) + 1
            row = np.searchsorted(offsets, newline - 1, "right") - 1
            ends = np.concatenate([newline, offsets[1:]])
            rows_of = np.concatenate([row, np.arange(len(batch))])
            order = np.lexsort([np.arange(len(ends)), ends, rows_of])
            ends, rows_of = ends[order], rows_of[order]
            starts = np.where(np.diff(rows_of, prepend=-1) > 0, offsets[rows_of], np.concatenate([[0], ends[:-1]]))
            tokens = np.zeros((2, len(ends)), np.int64)
            full = np.flatnonzero(ends > starts)
            if len(ids):
                tokens[:, full] = attribute(np.cumsum(lengths[ids]), ends[full])
            # A line's field is the one that its first byte is in.
            sizes = np.stack([batch.column(f"size{k}").to_numpy() for k in range(len(names))], axis=1) + 1
            begins = (offsets[:-1, None] + np.cumsum(sizes, axis=1) - sizes)[rows_of]
            field = (starts[:, None] >= begins).sum(axis=1) - 1
            fresh = (np.diff(rows_of, prepend=-1) > 0) | (np.diff(field, prepend=-1) != 0)
            at = np.arange(len(ends))
            line = at - np.maximum.accumulate(np.where(fresh, at, 0))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            base = characters[offsets[rows_of]]
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column("id"), pa.array(rows_of)), pc.take(pa.array(names), pa.array(field)),
                 *(pa.array(x, pa.int64()) for x in (line, characters[starts] - base, characters[ends] - base, *tokens))],
                ["id", "field", "line", "start", "end", "n_tokens", "n_crossing"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, {_SCHEMA}").withColumnRenamed("id", id_col)


def document_sections(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of source, language and text lines of all documents below ``root``."""
    return section_tokens(spark.read.parquet(f"{root}/documents.parquet"), ["source", "lang", "text"])
