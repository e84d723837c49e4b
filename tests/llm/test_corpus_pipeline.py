from corpus_pipeline import simhash_dedup
from tests.llm.samples import documents, prose


def test_repeated_and_missing_ids_lose_and_keep_nothing(spark):
    a, b, c, d = (prose(k, 200) for k in range(50, 54))
    docs = documents(spark, [a, b, c, c, d, d, a, d], [1, 1, None, None, None, 7, 5, 9])
    kept = simhash_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (1, b), (None, c), (7, d)], key=str)
    assert simhash_dedup(spark, docs.limit(0), "").count() == 0
