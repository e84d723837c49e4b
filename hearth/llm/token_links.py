"""Which tokens of two tokenizers cover the same text.

Both tokenizers encode every text. Where a token of each ends at the same byte the
text is cut, and the tokens between two cuts form a group: they spell the same
bytes, so each token of one side is linked with each of the other. Counted over a
corpus, the links say which token of one tokenizer stands for which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import written
from hearth.llm.tokens import TOKENIZER_FILE, encoder, tokenizer_path
from hearth.llm.words import slices, text_bytes

PIECES_FILE = "piece_bpe_32k.model"
#: Documents whose linked pairs are counted together, as bytes of text.
ALIGN_BYTES = 8 << 20
#: Encoding and aligning take many times the memory of their text, so less is taken at once.
_BYTES_AT_ONCE = 2 << 20
_PAIRS_AT_ONCE = 1 << 16
#: Byte-level vocabularies write these bytes as the character of the same number and
#: the others, in order, as the characters from 256 on.
_AS_THEMSELVES = [*range(33, 127), *range(161, 173), *range(174, 256)]


class Spelling:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)]


class Tokenizers:
    """A byte-level BPE tokenizer (side A) and a sentencepiece one (side B), whose
    vocabulary begins words with a space, so side A encodes a space before the text."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(byte_level), SentencePieceProcessor(model_file=pieces)
        others = [b for b in range(256) if b not in _AS_THEMSELVES]
        byte = {chr(b): b for b in _AS_THEMSELVES} | {chr(256 + k): b for k, b in enumerate(others)}
        tokens = [b""] * self.a.tokenizer.get_vocab_size()
        for token, k in self.a.tokenizer.get_vocab(with_added_tokens=False).items():
            tokens[k] = bytes(byte.get(c, 0) for c in token)
        self.a_spelling = Spelling(tokens)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_spelling = Spelling([bytes([int(name[1:-1], 16)]) if self.b.is_byte(k)
                                    else name.replace("▁", " ").encode() for k, name in enumerate(names)])
        self.a_words, self.b_words = ([str(k).encode() for k in range(len(t))]
                                      for t in (tokens, names))

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """The tokens of both sides. Texts that are null or empty, or that one side
        doesn't spell exactly, have none."""
        spaced = pc.binary_join_element_wise(" ", texts.cast(pa.string()).fill_null(""), "")
        data, rows = text_bytes(spaced)
        a = Tokens(*self.a.encode(spaced))
        found = [np.array(self.b.encode(t.as_py() or ""), np.int64) for t in texts]
        b = Tokens(np.concatenate([np.zeros(0, np.int64), *found]), np.cumsum([0, *map(len, found)]))
        good = np.diff(rows) > 1
        for side, spelling in ((a, self.a_spelling), (b, self.b_spelling)):
            good &= _spelt(side, spelling, data, rows)
        return a.only(good), b.only(good)


@dataclass
class Tokens:
    """Token ids of many texts; those of text r are ``rows[r]`` to ``rows[r + 1]``."""

    ids: np.ndarray
    rows: np.ndarray

    def only(self, good: np.ndarray) -> Tokens:
        sizes = np.diff(self.rows)
        return Tokens(self.ids[np.repeat(good, sizes)], np.concatenate([[0], np.cumsum(sizes * good)]))


def _spelt(side: Tokens, spelling: Spelling, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text spell its bytes."""
    ends = np.concatenate([[0], np.cumsum(spelling.sizes[side.ids])])
    good = np.diff(ends[side.rows]) == np.diff(rows)
    wrong = spelling.spell(side.only(good).ids) != data[np.repeat(good, np.diff(rows))]
    if wrong.any():
        sizes = np.diff(rows)[good]
        good[np.flatnonzero(good)[np.unique(np.repeat(np.arange(len(sizes)), sizes)[wrong])]] = False
    return good


@dataclass
class Alignment:
    """Tokens of both sides and their groups: group g has the tokens ``a_cuts[g]`` to
    ``a_cuts[g + 1]`` of A and likewise of B; those of text r are ``rows[r]`` to ``rows[r + 1]``."""

    a: Tokens
    b: Tokens
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    rows: np.ndarray


def align(a: Tokens, b: Tokens, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Merge the token ends of all texts in lockstep; sizes are the tokens' bytes.

    Each text has a pointer to its next token on either side. A step compares the
    ends of these tokens for all texts at once and moves on the pointer that is
    behind, or both where the ends are equal: there it marks a cut, which also links
    the tokens passed since the text's last cut. Texts at their end leave the state.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_last, b_last = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    some = np.diff(a.rows) > 0
    i, j, stop = a.rows[:-1][some], b.rows[:-1][some], a.rows[1:][some]
    while len(i):
        behind = a_ends[i] - b_ends[j]
        cut = behind == 0
        a_last[i[cut]] = b_last[j[cut]] = True
        i, j = i + (behind <= 0), j + (behind >= 0)
        left = i < stop
        if not left.all():
            i, j, stop = i[left], j[left], stop[left]
    a_cuts, b_cuts = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
    return Alignment(a, b, a_cuts, b_cuts, np.searchsorted(a_cuts, a.rows))


def link_counts(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, times) of the distinct linked id pairs of each text, in this order.
    A pair is A's id times 2**32 plus B's."""
    p, q = np.diff(found.a_cuts), np.diff(found.b_cuts)
    text = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    wide = p * q > _PAIRS_AT_ONCE
    # Most groups are small: all their pairs are listed at once.
    small = np.flatnonzero(~wide)
    sizes = (p * q)[small]
    group = np.repeat(small, sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pairs = (found.a.ids[found.a_cuts[group] + at // q[group]].astype(np.int64) << 32) + found.b.ids[
        found.b_cuts[group] + at % q[group]]
    texts, pairs, times = _summed(text[group], pairs, np.ones(len(pairs), np.int64))
    if wide.any():
        # Long runs of a sign may never be cut; their few different tokens are paired instead.
        parts = [(texts, pairs, times)]
        for g in np.flatnonzero(wide):
            x, m = np.unique(found.a.ids[found.a_cuts[g]:found.a_cuts[g + 1]].astype(np.int64), return_counts=True)
            y, n = np.unique(found.b.ids[found.b_cuts[g]:found.b_cuts[g + 1]], return_counts=True)
            pair = ((x[:, None] << 32) + y).ravel()
            parts.append((np.full(len(pair), text[g]), pair, np.outer(m, n).ravel()))
        texts, pairs, times = _summed(*map(np.concatenate, zip(*parts)))
    return texts, pairs, times


def _summed(texts: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((pairs, texts))
    texts, pairs, times = texts[order], pairs[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(texts) != 0) | (np.diff(pairs) != 0)])[:len(texts)])
    return texts[first], pairs[first], np.add.reduceat(times, first) if len(first) else times


def group_texts(found: Alignment, a_words: list[bytes], b_words: list[bytes]) -> Iterator[bytes]:
    """Each text's groups written out, such as ``5,7|9;8|10,11``; a text without tokens is empty."""
    # Every number is looked up with the sign after it; A's tokens of a group come before B's.
    signs = [[w + s for w in words] for words, s in ((a_words, b","), (a_words, b"|"), (b_words, b","), (b_words, b";"))]
    table = [x for part in signs for x in part]
    a, b = found.a.ids.astype(np.int64), found.b.ids + 2 * len(a_words)
    a[found.a_cuts[1:] - 1] += len(a_words)
    b[found.b_cuts[1:] - 1] += len(b_words)
    code = np.zeros(len(a) + len(b), np.int64)
    code[np.arange(len(a)) + np.repeat(found.b_cuts[:-1], np.diff(found.a_cuts))] = a
    code[np.arange(len(b)) + np.repeat(found.a_cuts[1:], np.diff(found.b_cuts))] = b
    ends = found.a.rows + found.b.rows
    for first, last in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield b"".join([table[k] for k in code[first:last].tolist()])[:-1]


_tokenizers: dict[tuple[str, str], Tokenizers] = {}


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[tuple[pa.Array, Alignment, Tokenizers]]:
    if paths not in _tokenizers:
        _tokenizers[paths] = Tokenizers(*paths)
    both = _tokenizers[paths]
    for batch in slices(batches, "text", _BYTES_AT_ONCE):
        a, b = both.encode(batch.column(1))
        yield batch.column(0), align(a, b, both.a_spelling.sizes[a.ids], both.b_spelling.sizes[b.ids]), both


def _forget(paths: tuple[str, str]) -> None:
    """Free what encoding has kept: the process goes on to other tasks, which need the memory."""
    if paths in _tokenizers:
        _tokenizers[paths].a.forget()
    pa.default_memory_pool().release_unused()


def _paths(folder: str | None) -> tuple[str, str]:
    return tokenizer_path(folder, TOKENIZER_FILE), tokenizer_path(folder, PIECES_FILE)


def _lists(values: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(values))


def token_groups(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the token ids of both tokenizers (``a``,
    ``b``) and how many of them each group has (``a_sizes``, ``b_sizes``)."""
    paths, kind = _paths(folder), docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, _ in _aligned(batches, paths):
            yield pa.RecordBatch.from_arrays([
                ids, _lists(found.a.ids.astype(np.int32), found.a.rows), _lists(found.b.ids.astype(np.int32), found.b.rows),
                _lists(np.diff(found.a_cuts).astype(np.int32), found.rows),
                _lists(np.diff(found.b_cuts).astype(np.int32), found.rows)], ["id", "a", "b", "a_sizes", "b_sizes"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(find, f"id {kind}, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>")
            .withColumnRenamed("id", id_col))


def _linked(docs: DataFrame, paths: tuple[str, str], id_col: str, text_col: str) -> DataFrame:
    """One row per document with its distinct linked pairs and how often each is linked.

    Documents aligned together form a shard. Its first row also has the shard's
    distinct pairs and how many of its documents hold each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, shard long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<long>, shard_pairs array<long>, shard_documents array<long>")
    names = [part.split()[0] for part in schema.split(", ")]

    def rows(ids: pa.Array, found: Alignment, both: Tokenizers) -> list[pa.Array]:
        texts, pairs, times = link_counts(found)
        ends = np.searchsorted(texts, np.arange(len(ids) + 1))
        links = np.concatenate([[0], np.cumsum(times)])[ends]
        groups = [sha256(g).hexdigest() if g else "" for g in group_texts(found, both.a_words, both.b_words)]
        return [ids, *(pa.array(np.diff(x)) for x in (found.a.rows, found.b.rows, found.rows, links)),
                pa.array(groups, pa.string()), _lists(pairs, ends), _lists(times, ends)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", ALIGN_BYTES):
            ids, *columns = map(pa.concat_arrays, zip(*(rows(*x) for x in _aligned(iter([batch]), paths))))
            known, documents = np.unique(columns[-2].flatten().to_numpy(), return_counts=True)
            once = np.minimum(np.arange(len(ids) + 1), 1)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.full(len(ids), shard)), *columns, _lists(known, once * len(known)),
                _lists(documents, once * len(documents))], names)
            shard += 1
        _forget(paths)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(find, schema)


def _weighed(rows: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of one shard with what the corpus says about their pairs."""
    pair, documents = known["pair"].to_numpy(), known["documents"].to_numpy()
    most = known["most"].to_numpy()
    order = np.argsort(pair)
    lists, times = rows["pairs"].combine_chunks(), rows["times"].combine_chunks().flatten().to_numpy()
    at = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)]
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    best, total = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
                   for x in (times * (documents[at] == most[at]), times * documents[at]))
    kept = rows.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))
            .append_column("groups_sha256", rows["groups_sha256"]))


def token_links(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What the links of two tokenizers say about ``docs``, as two tables.

    The first has one row per row of ``docs``: its id, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links to the id that A's id is linked with
    in most documents; ties count), ``count_sum`` (documents that hold the linked id
    pair, summed over links) and ``groups_sha256``, a checksum of the groups.
    The second has (a, b, ``documents``) for every linked id pair.

    Null and empty texts, and those that a tokenizer doesn't spell exactly, have no
    tokens: their numbers are 0 and their checksum is empty. Repeated rows count as
    documents of their own.
    """
    rows = written(_linked(docs, _paths(folder), id_col, text_col), "token-links")
    held = rows.where(F.size("shard_pairs") > 0).select(
        F.col("shard").alias("of"), F.explode(F.arrays_zip("shard_pairs", "shard_documents")).alias("x")).select(
        "of", F.col("x.shard_pairs").alias("pair"), F.col("x.shard_documents").alias("documents"))
    counts = written(held.groupBy("pair").agg(F.sum("documents").alias("documents")), "pair-counts")
    a = F.shiftright("pair", 32)
    # One row for each id of A's vocabulary, which has fewer than 2**16.
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    known = held.select("of", "pair").join(
        counts.join(F.broadcast(most), a == F.col("a")).select("pair", "documents", "most"), "pair")
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "n_best long, count_sum long, groups_sha256 string")
    # A shard is at most as many bytes of text as are aligned together, or one document.
    weighed = (rows.drop("shard_pairs", "shard_documents").groupBy("shard")
               .cogroup(known.groupBy("of")).applyInArrow(_weighed, schema))
    return (weighed.withColumnRenamed("id", id_col),
            counts.select(a.alias("a"), F.col("pair").bitwiseAND(2 ** 32 - 1).alias("b"), "documents"))


def document_token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in every document below ``root``."""
    return token_links(spark.read.parquet(f"{root}/documents.parquet"))[0]
