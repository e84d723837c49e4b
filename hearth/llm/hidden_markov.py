"""Scoring texts with a hidden Markov language model.

Words are drawn from latent states. Every word of the training texts has its own
expected count in each state; a word that they lack is drawn by its length.

Texts travel as packed shards of a few million words: ``pack`` numbers each
shard's words, ``count_words`` adds up every word over all shards and ``code``
hands the counts back to the shards. ``train`` repeats Baum-Welch: shards return
their words' expected counts by state, which are summed in buckets of word hashes
and handed back for the next round, so no task ever holds the whole vocabulary.
The shards themselves are stored in buckets and stay where they are: only counts are
shuffled. Only the sums are stored between rounds, and each round's replace the last ones.
``log_likelihoods`` runs the forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import Steps
from hearth.llm.words import SPACED, find_words, slices

STATES = 6
SHAPES = 24
ROUNDS = 4
SMOOTHING = 0.1
STRETCH = 64  # tokens of a text that training and the forward recursion take side by side
_TOGETHER = 1024
_BUCKET_WORDS = 1_000_000
#: Each shard has its own copy of a word's numbers, so larger shards take less disk.
_SHARD_TOKENS = 4_000_000
_END = np.uint64(0)  # stands for the end of a text, which counts as a token


def _packed(parts: list[np.ndarray], kind) -> pa.Array:
    """Each array compressed, with the first bytes of all numbers first, then the second ones."""
    size = np.dtype(kind).itemsize
    planes = [np.ascontiguousarray(x.astype(kind).reshape(-1).view(np.uint8).reshape(-1, size).T) for x in parts]
    return pa.array([x.nbytes.to_bytes(8, "little") + pa.compress(x.tobytes(), "zstd", asbytes=True) for x in planes],
                    pa.binary())


def _unpacked(value: pa.Scalar, kind) -> np.ndarray:
    data, size = value.as_buffer(), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def pack(docs: DataFrame, id_col: str, text_col: str, held_out: int) -> DataFrame:
    """One row a shard: ids and sizes of its documents, their words as numbers
    into the shard's distinct words, and of these, by hash, the shape and the
    count in training documents."""
    out = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(held_out)) == 0
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(out, F.lit(False)).alias("held_out"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), SPACED)
            hashes = np.insert(np.maximum(words.hashes, np.uint64(1)), words.rows[1:], _END)
            lengths = np.insert(np.minimum(words.ends - words.starts, SHAPES - 1).astype(np.int8), words.rows[1:], 0)
            yield batch.column("id"), batch.column("held_out"), np.diff(words.rows) + 1, hashes, lengths

    def shard(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, held = (pa.concat_arrays(x) for x in list(zip(*parts))[:2])
        sizes, hashes, lengths = (np.concatenate(x) for x in list(zip(*parts))[2:])
        word, distinct = pd.factorize(hashes)
        order = np.argsort(distinct)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word, distinct = place[word], distinct[order]
        shapes = np.zeros(len(distinct), np.int8)
        shapes[word] = lengths
        learnt = np.repeat(~held.to_numpy(zero_copy_only=False), sizes)
        seen = np.bincount(word[learnt], minlength=len(distinct))
        lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), x) for x in (ids, held)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *lists, _packed([sizes], np.int64), _packed([word], np.int32),
             pa.array([len(distinct)]), _packed([distinct], np.uint64), _packed([shapes], np.int8),
             _packed([seen], np.int64)],
            ["shard", "ids", "held_out", "sizes", "words", "n_words", "hashes", "shapes", "seen"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, tokens = TaskContext.get().partitionId() << 32, [], 0
        for part in read(batches):
            parts.append(part)
            tokens += len(part[3])
            if tokens >= _SHARD_TOKENS:
                yield shard(number, parts)
                number, parts, tokens = number + 1, [], 0
        if parts:
            yield shard(number, parts)

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(of, f"shard long, ids array<{kind}>, held_out array<boolean>, sizes binary, "
                               "words binary, n_words long, hashes binary, shapes binary, seen binary")


def count_words(shards: DataFrame, steps: Steps) -> DataFrame:
    """Adds up the words of all shards. One row per shard and bucket of hashes has
    the shard's words there: their ``places`` among the bucket's words and corpus
    ``counts``. One of each bucket's rows also has its ``tokens`` and ``known`` words."""
    buckets = (shards.agg(F.sum("n_words")).first()[0] or 0) // _BUCKET_WORDS + 1
    width = (1 << 64) // buckets + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([k * width for k in range(1, buckets)], np.uint64)
        for batch in batches:
            for k in range(len(batch)):
                hashes = _unpacked(batch.column("hashes")[k], np.uint64)
                cuts = np.searchsorted(hashes, edges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("shard")[k].as_py()] * buckets), pa.array(np.arange(buckets)),
                     *(_packed(np.split(_unpacked(batch.column(c)[k], kind), cuts), kind)
                       for c, kind in (("hashes", np.uint64), ("seen", np.int64)))],
                    ["shard", "bucket", "hashes", "seen"])

    def add(table: pa.Table) -> pa.Table:
        parts = [_unpacked(x, np.uint64) for x in table["hashes"]]
        word, distinct = pd.factorize(np.concatenate(parts))
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, word, np.concatenate([_unpacked(x, np.int64) for x in table["seen"]]))
        places, rest = np.split(word, np.cumsum([len(x) for x in parts])[:-1]), [0] * (len(table) - 1)
        return pa.table({
            "shard": table["shard"], "bucket": table["bucket"], "places": _packed(places, np.int32),
            "counts": _packed([counts[x] for x in places], np.int64),
            "tokens": pa.array([int(counts.sum()), *rest]), "known": pa.array([int((counts > 0).sum()), *rest])})

    dealt = shards.select("shard", "hashes", "seen").mapInArrow(
        deal, "shard long, bucket long, hashes binary, seen binary")
    return steps.write(dealt.groupBy("bucket").applyInArrow(
        add, "shard long, bucket long, places binary, counts binary, tokens long, known long"), "word-counts")


def code(shards: DataFrame, counted: DataFrame, tokens: int, known: int, steps: Steps) -> DataFrame:
    """Shards with their words' corpus counts and places (``cuts`` has the number of
    words in each bucket), and per document the base score and the number of known
    tokens. ``tokens`` and ``known`` words are those of the training texts."""

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("bucket")
        places = [_unpacked(x, np.int32) for x in right["places"]]
        counts = np.concatenate([_unpacked(x, np.int64) for x in right["counts"]])
        words, sizes = _unpacked(left["words"][0], np.int32), _unpacked(left["sizes"][0], np.int64)
        first = np.cumsum(sizes) - sizes
        base = np.log10((counts + SMOOTHING) / (tokens + SMOOTHING * (known + 1)))
        sums = [np.add.reduceat(x[words], first) for x in (base, (counts > 0).astype(np.int64))]
        return pa.table({
            **{c: left[c] for c in ("shard", "ids", "held_out", "sizes", "words", "shapes")},
            "draws": _packed([_unpacked(left["hashes"][0], np.uint64) >> np.uint64(48)], np.uint16),
            "counts": _packed([counts], np.int64), "places": _packed([np.concatenate(places)], np.int32),
            "cuts": _packed([np.array([len(x) for x in places])], np.int64),
            "base": _packed(sums[:1], np.float64), "seen": _packed(sums[1:], np.int64)})

    ids = shards.schema["ids"].dataType.simpleString()
    return steps.write(shards.drop("seen", "n_words").groupBy("shard").cogroup(
        counted.select("shard", "bucket", "places", "counts").groupBy("shard")).applyInArrow(
        meet, f"shard long, ids {ids}, held_out array<boolean>, sizes binary, words binary, shapes binary, "
              "draws binary, counts binary, places binary, cuts binary, base binary, seen binary"),
        "coded", by="shard", buckets=shards.count())


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """From expected counts, smoothed so that nothing is impossible."""
        k, parts = STATES, np.split(counts + SMOOTHING, [STATES, STATES + STATES ** 2])
        start, move, emit = parts[0], parts[1].reshape(k, k), parts[2].reshape(k, -1)
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def _stretches(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of ``STRETCH`` symbols, -1 after a text's end; the text
    of each row, and whether the text starts there."""
    rows = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), rows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    begin = (np.cumsum(sizes) - sizes)[text] + number * STRETCH
    left = sizes[text] - number * STRETCH
    step = np.arange(STRETCH)
    at = np.minimum(begin[:, None] + step, len(symbols) - 1)
    return np.where(step < left[:, None], symbols[at], -1), text, number


def _products(model: Model, cut: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward recursion of each stretch as a matrix, entry j, i for coming from
    state i to j and seeing the symbols, and the log10 of what it was scaled by."""
    k = STATES
    emit = np.hstack([model.emit, np.ones((k, 1))])
    products, logs = np.empty((k, k, len(cut))), np.zeros(len(cut))
    for first in range(0, len(cut), _TOGETHER):
        rows = slice(first, first + _TOGETHER)
        steps, begins = np.ascontiguousarray(cut[rows].T), number[rows] == 0
        n = len(begins)
        # ahead[j, i] is the chance to come from state i to j and see the symbols.
        ahead = np.repeat(np.eye(k)[:, :, None], n, axis=2)
        for t, symbol in enumerate(steps):
            moved = (model.move.T @ ahead.reshape(k, -1)).reshape(k, k, n)
            if t == 0:
                moved[:, :, begins] = model.start[:, None, None]
            moved *= emit[:, None, symbol]
            scale = moved.max(axis=(0, 1))
            moved /= scale
            ended = symbol < 0
            if ended.any():
                moved[:, :, ended], scale[ended] = ahead[:, :, ended], 1
            ahead = moved
            logs[rows] += np.log10(scale)
        products[:, :, rows] = ahead
    return products, logs


def _messages(products: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch, the chances of states just before it, and by its last state
    the chance (up to scale) of what follows in its text."""
    k, n = len(products), len(number)
    before, after = np.full((k, n), 1 / k), np.ones((k, n))
    order = np.argsort(number, kind="stable")
    levels = np.split(order, np.searchsorted(number[order], np.arange(1, number.max(initial=0) + 1)))[1:]
    for rows in levels:
        now = np.einsum("in,jin->jn", before[:, rows - 1], products[:, :, rows - 1])
        before[:, rows] = now / now.sum(axis=0)
    for rows in reversed(levels):
        now = np.einsum("jn,jin->in", after[:, rows], products[:, :, rows])
        after[:, rows - 1] = now / now.sum(axis=0)
    return before, after


def expected_counts(model: Model, cut: np.ndarray, number: np.ndarray | None = None) -> np.ndarray:
    """Baum-Welch counts of symbol rows: of starting states, moves and emissions.
    Rows are texts, or stretches in order with their ``number`` in their text."""
    number = np.zeros(len(cut), np.int64) if number is None else number
    before, behind = _messages(_products(model, cut, number)[0], number)
    k, n_symbols = STATES, model.emit.shape[1]
    emit = np.hstack([model.emit, np.ones((k, 1))])  # -1 picks the last column
    start, move, out = np.zeros(k), np.zeros((k, k)), np.zeros((k, n_symbols + 1))
    for first in range(0, len(cut), _TOGETHER):
        # States come first and rows last, so that every step works on whole vectors.
        symbols = np.ascontiguousarray(cut[first:first + _TOGETHER].T)
        live = symbols >= 0
        rows = slice(first, first + _TOGETHER)
        begins, come = number[rows] == 0, before[:, rows]
        seen = [emit[:, x] for x in symbols]
        ahead = np.empty((len(symbols), *seen[0].shape))
        for t, x in enumerate(seen):
            np.multiply(model.move.T @ ahead[t - 1] if t else np.where(begins, model.start[:, None], model.move.T @ come),
                        x, out=ahead[t])
            ahead[t] /= ahead[t].sum(axis=0)
        here, back = np.empty_like(ahead), behind[:, rows]
        for t in range(len(symbols) - 1, -1, -1):
            np.multiply(ahead[t], back, out=here[t])
            here[t] *= live[t] / here[t].sum(axis=0)
            last, moves = (ahead[t - 1], live[t]) if t else (come, live[t] & ~begins)
            after = seen[t] * back
            after *= moves / ((model.move.T @ last) * after).sum(axis=0)
            move += last @ after.T
            back = model.move @ after
            back += ~live[t]  # what lies behind a text's end says nothing
        start += here[0][:, begins].sum(axis=1)
        for state in range(k):
            np.add.at(out[state], symbols.ravel(), here[:, state].ravel())
    return np.concatenate([start, (move * model.move).ravel(), out[:, :n_symbols].ravel()])


@dataclass
class States:
    """What all shards share of a model: the chances to start and move, and by state
    the expected tokens and the expected share of each length among the known words."""

    start: np.ndarray
    move: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    known: int

    @classmethod
    def from_sums(cls, sums: np.ndarray, known: int) -> States:
        k = STATES
        start, move, tokens, lengths = np.split(sums, np.cumsum([k, k * k, k]))
        chances = Model.from_counts(np.concatenate([start, move, lengths]))
        return cls(chances.start, chances.move, tokens, chances.emit, known)

    def model(self, expected: np.ndarray, counts: np.ndarray, shapes: np.ndarray) -> Model:
        """The model of a shard's words from their ``expected`` counts by state. Over
        all known words and the lengths of unknown ones, each state's chances add up to 1."""
        extra = SMOOTHING * (self.tokens + SMOOTHING) / (self.tokens + SMOOTHING).sum()
        emit, unknown = expected + extra[:, None], counts == 0
        emit[:, unknown] = (extra * SHAPES)[:, None] * self.lengths[:, shapes[unknown]]
        emit /= (self.tokens + extra * (self.known + SHAPES))[:, None]
        return Model(self.start, self.move, emit)


def first_model(counts: np.ndarray, shapes: np.ndarray, draws: np.ndarray, seed: int) -> Model:
    """States begin as random variations of the corpus's words that tend to stay. A
    word's variation follows from its hash and is the same in every shard."""
    vary = np.random.default_rng(seed).exponential(size=(STATES, 1 << 16))
    stay = np.full((STATES, STATES), 0.1 / (STATES - 1)) + (0.9 - 0.1 / (STATES - 1)) * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), stay, (counts + SMOOTHING) * vary[:, draws])


def _word_model(shard: pa.Table, handed: pa.Table, states: States) -> Model:
    parts = [_unpacked(x, np.float32).reshape(STATES, -1) for x in handed.sort_by("bucket")["expected"]]
    return states.model(np.hstack(parts), _unpacked(shard["counts"][0], np.int64), _unpacked(shard["shapes"][0], np.int8))


def _tally(shard: pa.Table, model: Model) -> pa.Table:
    """One row per bucket with the shard's expected counts of its words by state;
    the first also has the ``sums`` that make ``States``."""
    k, sizes = STATES, _unpacked(shard["sizes"][0], np.int64)
    cut, text, number = _stretches(_unpacked(shard["words"][0], np.int32), sizes)
    held = shard["held_out"][0].values.to_numpy(zero_copy_only=False)
    learnt = ~held[text]
    chances, expected = np.split(expected_counts(model, cut[learnt], number[learnt]), [k + k * k])
    expected = expected.reshape(k, -1)
    # Each known word counts once, however frequent: words yet unknown are like the rare ones.
    once = expected / np.maximum(_unpacked(shard["counts"][0], np.int64), 1)
    lengths = [np.bincount(_unpacked(shard["shapes"][0], np.int8), x, SHAPES) for x in once]
    sums = np.concatenate([chances, expected.sum(axis=1), *lengths])
    cuts = np.cumsum(_unpacked(shard["cuts"][0], np.int64))[:-1]
    return pa.table({
        "shard": pa.array([shard["shard"][0].as_py()] * (len(cuts) + 1)), "bucket": pa.array(np.arange(len(cuts) + 1)),
        "places": _packed(np.split(_unpacked(shard["places"][0], np.int32), cuts), np.int32),
        "expected": _packed(np.split(expected, cuts, axis=1), np.float32),
        "sums": pa.array([sums.tolist(), *[[]] * len(cuts)], pa.list_(pa.float64()))})


def _summed(tallies: DataFrame) -> DataFrame:
    """One row per bucket: its words' expected counts over all shards, the shards with
    their words' ``places`` in it, and in one of the rows the ``sums`` over all shards."""

    def add(table: pa.Table) -> pa.Table:
        places = [_unpacked(x, np.int32) for x in table["places"]]
        total = np.zeros((STATES, 1 + max(x.max(initial=-1) for x in places)))
        for place, part in zip(places, table["expected"]):
            total[:, place] += _unpacked(part, np.float32).reshape(STATES, -1)  # a shard has a word once
        sums = [sum(x) for x in zip(*filter(None, table["sums"].to_pylist()))]
        return pa.table({
            "bucket": table["bucket"][:1], "shards": pa.array([table["shard"].to_pylist()], pa.list_(pa.int64())),
            "places": pa.array([table["places"].to_pylist()], pa.list_(pa.binary())),
            "expected": _packed([total], np.float32), "sums": pa.array([sums], pa.list_(pa.float64()))})

    return tallies.groupBy("bucket").applyInArrow(
        add, "bucket long, shards array<long>, places array<binary>, expected binary, sums array<double>")


def _handed_back(summed: DataFrame) -> GroupedData:
    """The expected counts summed over all shards, for each shard's words."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, shards, places, expected in zip(*batch.columns):
                total = _unpacked(expected, np.float32).reshape(STATES, -1)
                for shard, place in zip(shards.values, places.values):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard.as_py()]), pa.array([bucket.as_py()]),
                         _packed([total[:, _unpacked(place, np.int32)]], np.float32)], ["shard", "bucket", "expected"])

    return (summed.select("bucket", "shards", "places", "expected")
            .mapInArrow(deal, "shard long, bucket long, expected binary").groupBy("shard"))


def train(coded: DataFrame, known: int, steps: Steps, rounds: int = ROUNDS, seed: int = 11) -> tuple[States, DataFrame]:
    """Baum-Welch over the whole training texts. Returns what all shards share and the
    last round's expected counts of all words."""
    schema = "shard long, bucket long, places binary, expected binary, sums array<double>"

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                shard = pa.Table.from_batches([batch.slice(k, 1)])
                model = first_model(*(_unpacked(shard[c][0], kind) for c, kind in (
                    ("counts", np.int64), ("shapes", np.int8), ("draws", np.uint16))), seed)
                yield from _tally(shard, model).to_batches()

    def again(states: States) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda shard, handed: _tally(shard, _word_model(shard, handed, states))

    texts = coded.drop("ids", "base", "seen")
    tallies = texts.mapInArrow(begin, schema)
    for _ in range(rounds):
        summed = steps.write(_summed(tallies), "expected-counts")
        sums = summed.where(F.size("sums") > 0).select("sums").first()
        states = States.from_sums(np.array(sums[0]) if sums else np.zeros(STATES * (2 + STATES + SHAPES)), known)
        tallies = texts.drop("draws").groupBy("shard").cogroup(_handed_back(summed)).applyInArrow(again(states), schema)
    return states, summed


def log_likelihoods(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 P of each text's symbols by the scaled forward recursion.

    The recursion is a product of matrices, so stretches of a text are multiplied
    out side by side and then applied to the state distribution in order.
    """
    k = STATES
    cut, text, number = _stretches(symbols, sizes)
    products, logs = _products(model, cut, number)
    out = np.bincount(text, logs, len(sizes))
    state = np.full((k, len(sizes)), 1 / k)
    order = np.argsort(number, kind="stable")
    for rows in np.split(order, np.searchsorted(number[order], np.arange(1, number.max(initial=0) + 1))):
        now = np.einsum("in,jin->jn", state[:, text[rows]], products[:, :, rows])
        total = now.sum(axis=0)
        state[:, text[rows]] = now / total
        out[text[rows]] += np.log10(total)
    return out


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: int = 10,
                rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out`` (one in ``held_out`` ids, by
    CRC-32; the model doesn't learn from them), ``n_tokens`` (words and the end),
    ``n_known`` (of these, seen in training), ``train_tokens``, ``base_score`` (log10
    by smoothed word counts alone) and ``score`` (the model's log10 probability).

    A null or empty text is its end alone. Rows without an id are for training.
    """
    steps = Steps(docs.sparkSession)
    shards = steps.write(pack(docs, id_col, text_col, held_out), "shards")
    counted = count_words(shards, steps)
    tokens, known = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("known")).first())
    coded = code(shards, counted, tokens, known, steps)
    steps.drop("shards")
    steps.drop("word-counts")
    states, summed = train(coded, known, steps, rounds)

    def score(shard: pa.Table, handed: pa.Table) -> pa.Table:
        sizes = _unpacked(shard["sizes"][0], np.int64)
        likely = log_likelihoods(_word_model(shard, handed, states), _unpacked(shard["words"][0], np.int32), sizes)
        return pa.table({
            "id": shard["ids"][0].values, "held_out": shard["held_out"][0].values,
            "n_tokens": sizes, "n_known": _unpacked(shard["seen"][0], np.int64),
            "train_tokens": np.full(len(sizes), tokens), "base_score": _unpacked(shard["base"][0], np.float64),
            "score": likely})

    kind = docs.schema[id_col].dataType.simpleString()
    return (coded.drop("draws", "places", "cuts").groupBy("shard").cogroup(_handed_back(summed))
            .applyInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double").withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents below ``root``."""
    return text_scores(spark.read.parquet(f"{root}/documents.parquet"))
