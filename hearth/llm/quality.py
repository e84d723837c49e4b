"""Quality scores by attention over passages.

A text is a bag of passages, and only the whole text has a label. Each passage
is encoded from what it is made of (characters, word lengths, repetition), a
gated attention network weighs the encoded passages, and their weighted sum is
scored. Scores never see a text's id, source or language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hearth.llm.words import SPACED, find_words, slices, text_bytes

PASSAGE_WORDS = 64
#: Labelled documents that the network is fitted to, those with the smallest hashes.
SAMPLE_DOCUMENTS = 6000
HIDDEN = 24
EPOCHS = 12
_CHUNK = 1 << 20

#: What a byte counts as: a small letter, a sign or white-space character each for
#: itself, a capital letter, a digit, the first or a later byte beyond ASCII.
_KIND = np.arange(256)
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[0x80:0xC0], _KIND[0xC0:] = 0x80, 0xC0
_KIND = np.unique(_KIND, return_inverse=True)[1]
_KINDS = int(_KIND.max()) + 1
FEATURES = _KINDS + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of all texts, and where each text's begin.
    A text without words is one passage of zeros."""
    data, _ = text_bytes(texts)
    words = find_words(texts, SPACED)
    sizes = np.diff(words.rows)
    counts = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    number = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    begin = np.repeat(words.rows[:-1], counts) + number * PASSAGE_WORDS
    length = np.clip(np.repeat(words.rows[1:], counts) - begin, 0, PASSAGE_WORDS)
    out = np.zeros((len(begin), FEATURES))
    filled = np.flatnonzero(length)
    if not len(filled):
        return out, first
    starts, ends = words.starts[begin[filled]], words.ends[begin[filled] + length[filled] - 1]
    edges = np.stack([starts, ends], axis=1).ravel()  # passages and the gaps between them in turn
    for low in range(0, len(data), _CHUNK):
        high = min(low + _CHUNK, len(data))
        a, b = np.searchsorted(edges, [low, high - 1], "right")
        place = np.repeat(np.arange(a, b + 1), np.diff(np.concatenate([[low], edges[a:b], [high]])))
        inside = place % 2 == 1
        rows = place[inside] // 2
        if len(rows):
            found = np.bincount((rows - rows[0]) * _KINDS + _KIND[data[low:high][inside]])
            table = np.zeros((rows[-1] - rows[0] + 1) * _KINDS)
            table[:len(found)] = found
            out[filled[rows[0]:rows[-1] + 1], :_KINDS] += table.reshape(-1, _KINDS)
    out[filled, :_KINDS] = np.sqrt(out[filled, :_KINDS] / (ends - starts)[:, None])
    step = np.arange(PASSAGE_WORDS)
    for low in range(0, len(filled), 1 << 14):
        some = filled[low:low + (1 << 14)]
        at = np.minimum(begin[some, None] + step, len(words.starts) - 1)
        there, n = step < length[some, None], length[some]
        hashes = np.where(there, words.hashes[at], np.uint64(0))
        out[some, _KINDS] = ((hashes[:, 1:] == hashes[:, :-1]) & there[:, 1:]).sum(axis=1) / n
        hashes.sort(axis=1)
        out[some, _KINDS + 1] = np.minimum((hashes[:, 1:] != hashes[:, :-1]).sum(axis=1) + (n == PASSAGE_WORDS), n) / n
        size = np.where(there, words.ends[at] - words.starts[at], 0)
        out[some, _KINDS + 2] = np.log1p(size.sum(axis=1) / n)
        out[some, _KINDS + 3] = n / PASSAGE_WORDS
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Weights of the network, and how features are centred and scaled."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def run(self, features: np.ndarray, first: np.ndarray) -> tuple:
        """Everything computed on the way to the scores, which come last."""
        encode, bias, gate_a, gate_b, attend, score, offset = self.weights
        x = (features - self.centre) / self.scale
        hidden = np.tanh(x @ encode + bias)
        a, b = np.tanh(hidden @ gate_a), _sigmoid(hidden @ gate_b)
        raw, text = (a * b) @ attend, np.repeat(np.arange(len(first) - 1), np.diff(first))
        weight = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[text])
        weight /= np.add.reduceat(weight, first[:-1])[text]
        whole = np.add.reduceat(hidden * weight[:, None], first[:-1])
        return x, hidden, a, b, text, weight, whole, _sigmoid(whole @ score + offset[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.run(*passages(texts))[-1] if len(texts) else np.zeros(0)

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of ``weights``."""
        _, _, gate_a, gate_b, attend, score, _ = self.weights
        x, hidden, a, b, text, weight, whole, found = self.run(features, first)
        error = (found - labels) / len(labels)
        back = (error[:, None] * score)[text]
        pull = (hidden * back).sum(axis=1)
        pull = weight * (pull - np.add.reduceat(weight * pull, first[:-1])[text])
        into_a, into_b = pull[:, None] * attend * b * (1 - a ** 2), pull[:, None] * attend * a * b * (1 - b)
        into = (weight[:, None] * back + into_a @ gate_a.T + into_b @ gate_b.T) * (1 - hidden ** 2)
        return [x.T @ into, into.sum(axis=0), hidden.T @ into_a, hidden.T @ into_b, (a * b).T @ pull,
                whole.T @ error, np.array([error.sum()])]


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> AttentionModel:
    """Fit the network to labelled texts with Adam. Without any, all scores are 0.5."""
    random = np.random.default_rng(seed)
    shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    weights = [random.normal(0, s[0] ** -0.5, s) if len(s) > 1 else np.zeros(s) for s in shapes]
    weights[4] = random.normal(0, 0.1, HIDDEN)
    if not len(labels):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02, weights)
    mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    sizes = np.diff(first)
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(labels)), -(-len(labels) // 128)):
            ends = np.cumsum(sizes[some])
            rows = np.arange(ends[-1]) + np.repeat(first[some] - ends + sizes[some], sizes[some])
            step += 1
            for k, g in enumerate(model.gradients(features[rows], np.concatenate([[0], ends]), labels[some])):
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g * g
                weights[k] -= 0.004 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """One document in three, by the CRC-32 of its id: the network never learns from it."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Fit a network to at most ``sample`` labelled documents (``labels`` has
    doc_id and quality, 1 for good and 0 for bad) that are not held out."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled"), "quality").orderBy(F.xxhash64("labelled"), "labelled").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, first = passages(batch.column("text"))
            bags = [found[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(bags, pa.binary())],
                                             ["doc_id", "quality", "bag"])

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality {labels.schema['quality'].dataType.simpleString()}"
    table = texts.select("doc_id", "quality", "text").mapInArrow(encode, f"{kinds}, bag binary").toArrow().sort_by("doc_id")
    bags = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, FEATURES) for x in table["bag"]]
    features = np.concatenate([np.zeros((0, FEATURES)), *bags])
    return fit(features, np.cumsum([0, *map(len, bags)]), table["quality"].to_numpy().astype(float))


def with_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text") -> DataFrame:
    """``row`` (the row of ``docs``) and ``score``, from 0 to 1, higher for better
    texts. Null counts as empty; an empty text has a score too."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    rows = docs.toDF(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(text)))], [*names, "score"])

    scored = rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
    return scored.select(F.struct(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)]).alias("row"), "score")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a network fitted to ``labels`` scores below 0.5."""
    return with_quality(docs, train(docs, labels)).where("score >= 0.5").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents below ``root``, learnt from the labels there."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = with_quality(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
