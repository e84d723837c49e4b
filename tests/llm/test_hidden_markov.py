import math
import os
import uuid
import zlib
from collections import Counter

import numpy as np

from hearth.llm import hidden_markov, tables
from hearth.llm.hidden_markov import Model, expected_counts, log_likelihoods, text_scores
from tests.llm.samples import documents, odd_texts, prose


def random_model(seed, symbols):
    return Model.from_counts(np.random.default_rng(seed).uniform(0, 5, hidden_markov.STATES * (1 + hidden_markov.STATES + symbols)))


def plain_forward(model, symbols):
    state = model.start * model.emit[:, symbols[0]]
    for s in symbols[1:]:
        state = (state @ model.move) * model.emit[:, s]
    return math.log10(state.sum())


def test_forward_recursion_is_exact():
    model, r = random_model(1, 9), np.random.default_rng(2)
    sizes = np.array([1, 2, 63, 64, 65, 128, 200, 1, 130])
    symbols = r.integers(0, 9, sizes.sum())
    parts = np.split(symbols, np.cumsum(sizes)[:-1])
    assert np.allclose(log_likelihoods(model, symbols, sizes), [plain_forward(model, p) for p in parts])


def test_expected_counts_match_all_paths():
    model = random_model(3, 4)
    k, rows = hidden_markov.STATES, np.array([[0, 3, 1, -1], [2, -1, -1, -1]])
    start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros((k, 4))
    for row in ([0, 3, 1], [2]):
        paths = np.stack(np.meshgrid(*[range(k)] * len(row), indexing="ij"), -1).reshape(-1, len(row))
        p = model.start[paths[:, 0]] * np.prod([model.emit[paths[:, t], row[t]] for t in range(len(row))], axis=0)
        for t in range(1, len(row)):
            p = p * model.move[paths[:, t - 1], paths[:, t]]
        p /= p.sum()
        np.add.at(start, paths[:, 0], p)
        for t in range(len(row)):
            np.add.at(emit[:, row[t]], paths[:, t], p)
            if t:
                np.add.at(move, (paths[:, t - 1], paths[:, t]), p)
    assert np.allclose(expected_counts(model, rows), np.concatenate([start, move.ravel(), emit.ravel()]))


def test_expected_counts_carry_over_stretches():
    model, r, sizes = random_model(5, 7), np.random.default_rng(6), np.array([1, 64, 65, 200, 130])
    symbols = r.integers(0, 7, sizes.sum())
    whole = sum(expected_counts(model, x[None]) for x in np.split(symbols, np.cumsum(sizes)[:-1]))
    cut, _, number = hidden_markov._stretches(symbols, sizes)
    assert np.allclose(expected_counts(model, cut, number), whole)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_BUCKET_WORDS", 50)  # several buckets of words
    two = ["ab cd ef gh ij".split(), "qr st uv wx yz".split()]  # two made-up languages
    r = np.random.default_rng(1)
    texts = odd_texts() + [" ".join(r.choice(two[k % 2], 40)) for k in range(300)] + [prose(9, 20)]
    rows = sorted(text_scores(documents(spark, texts).repartition(4)).collect())
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 10 == 0 for k in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    n, v = sum(counts.values()), len(counts)
    for k, row in enumerate(rows):
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[k])
        assert tuple(row)[:5] == (k, held[k], len(tokens[k]), sum(counts[w] > 0 for w in tokens[k]), n)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    unseen = [x for x in rows[10:310] if x.held_out]
    assert sum(x.score for x in unseen) > sum(x.base_score for x in unseen) + 5 * len(unseen)


def test_empty_table(spark):
    assert text_scores(documents(spark, [])).count() == 0


def test_rare_words_of_equal_length_tell_topics_apart(spark):
    r = np.random.default_rng(4)
    common = [f"c{k:04}" for k in range(1100)]  # made-up words, each more frequent than any topic's
    topics = [[f"{t}{k:04}" for k in range(300)] for t in "xy"]
    texts = [" ".join(common)] * 60 + [" ".join(r.choice(topics[k % 2], 60)) for k in range(600)]
    rows = [x for x in text_scores(documents(spark, texts)).collect() if x.doc_id >= 60 and x.held_out]
    assert sum(x.score - x.base_score for x in rows) > 25 * len(rows)


def test_scores_hold_for_any_shards_and_leave_only_the_last_counts(spark, monkeypatch, tmp_path):
    docs = documents(spark, odd_texts() + [prose(k, 60) for k in range(90)]).coalesce(1)
    whole = sorted(text_scores(docs).collect())
    monkeypatch.setattr(hidden_markov, "_SHARD_TOKENS", 1500)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    monkeypatch.setattr(tables, "fresh_folder", lambda _, label: f"{tmp_path}/{label}-{uuid.uuid4().hex}")
    try:
        parts = sorted(text_scores(docs).collect())
    finally:
        spark.conf.set(batch, usual)
    assert [r[:5] for r in parts] == [r[:5] for r in whole]
    assert np.allclose([r[5:] for r in parts], [r[5:] for r in whole], rtol=1e-4)
    assert sorted(x.rsplit("-", 1)[0] for x in os.listdir(tmp_path)) == ["coded", "expected-counts"]


def test_only_counts_are_shuffled_once_shards_are_coded(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_SHARD_TOKENS", 500)
    tables_before = spark.catalog.listTables()
    scores = text_scores(documents(spark, odd_texts() + [prose(k, 60) for k in range(40)]).coalesce(1))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(shard") == 1 and "Bucketed: true" in plan
    assert spark.catalog.listTables() == tables_before
    assert scores.count() == len(odd_texts()) + 40
