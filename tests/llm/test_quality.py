import numpy as np
import pyarrow as pa

from hearth.llm import quality
from hearth.llm.quality import FEATURES, AttentionModel, fit, good_documents, passages, train, with_quality
from tests.llm.samples import documents, odd_texts, prose


def test_passages_do_not_depend_on_neighbours(monkeypatch):
    texts = odd_texts() + [prose(3, 64), prose(4, 65), "a a a a b"]
    whole, first = passages(pa.array(texts))
    assert np.isfinite(whole).all()
    monkeypatch.setattr(quality, "_CHUNK", 1000)
    for k, text in enumerate(texts):
        alone, _ = passages(pa.array([text], pa.string()))
        assert np.allclose(alone, whole[first[k]:first[k + 1]])
        assert len(alone) == max(1, -(-len((text or "").split()) // 64))
    assert whole[-1][-4:-1].round(3).tolist() == [0.6, 0.4, 0.693]  # repeats, distinct words, their length


def test_gradients_match_differences():
    r = np.random.default_rng(0)
    features, first, labels = r.normal(size=(9, FEATURES)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])
    model = fit(features, first, labels, epochs=1)

    def loss():
        p = model.run(features, first)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weights, gradient in zip(model.weights, model.gradients(features, first, labels)):
        at = tuple(0 for _ in weights.shape)
        before = weights[at]
        weights[at] = before + 1e-5
        high = loss()
        weights[at] = before - 1e-5
        low = loss()
        weights[at] = before
        assert np.isclose((high - low) / 2e-5, gradient[at], atol=1e-6)


def test_learns_to_tell_noise_from_prose(spark):
    # Made-up noise: good texts with one passage of shouting in the middle.
    good = [prose(k, 200) for k in range(300)]
    bad = [prose(k, 90) + " " + " ".join(["BUY!!! NOW!!!"] * 40) + " " + prose(k, 40) for k in range(300, 600)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(600)] + [(None, 1), (700, None)], "doc_id long, quality int")
    model = train(docs, labels)
    scores = {r.row.doc_id: r.score for r in with_quality(docs, model).collect()}
    unseen = [r.doc_id for r in docs.where(quality.held_out(docs["doc_id"])).collect()]
    assert len(unseen) > 100 and np.mean([(scores[k] >= 0.5) == (k < 300) for k in unseen]) > 0.95
    odd = documents(spark, odd_texts()).selectExpr("*", "1 AS score", "2 AS row")
    assert all(0 <= r.score <= 1 for r in with_quality(odd, model).collect())
    assert good_documents(docs.limit(0), labels).count() == 0


def test_without_labels_every_score_is_even():
    model = fit(np.zeros((0, FEATURES)), np.zeros(1, np.int64), np.zeros(0))
    assert isinstance(model, AttentionModel) and model.scores(pa.array(["some text", None])).tolist() == [0.5, 0.5]
