import pytest

from hearth.llm.mixing import mix, source_targets, taken
from tests.llm.samples import documents, odd_texts, prose


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight, cap, and share what is left again until nothing is."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        each = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += each * weight[s]
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], most * sizes[s]) for s in names}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 900, "c": 30, None: 500}, {"a": 5}, {"a": 1, "b": 1, "c": 10_000, "d": 3, "é": 77, "Z": 0},
    {f"s{k}": (k * 7919) % 1000 for k in range(40)}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(shared_out(sizes))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = documents(spark, [prose(k, 20 + k % 30) for k in range(3000)])
    rows = taken(docs, ["doc_id", "source"]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, taken(docs.repartition(7), ["doc_id", "source"]).collect()))
    for source in ("s0", "s1", "s2"):
        own = [r for r in rows if r.row.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.06)
        assert all(r.copies <= 2 for r in own)
    assert mix(docs).count() == sum(r.copies for r in rows)


def test_few_documents_of_very_different_length_come_near_the_target(spark):
    lengths = [int(1.06 ** (k % 150)) for k in range(600)]
    docs = documents(spark, [" ".join(["w"] * n) for n in lengths])
    shares = []
    for seed in range(6):
        rows = taken(docs, ["doc_id", "source"], seed=seed).collect()
        for source in ("s0", "s1", "s2"):
            own = [r for r in rows if r.row.source == source]
            assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 2 * max(r["size"] for r in own)
            shares.append((sum(r.copies for r in own) / len(own), own[0].target / own[0].source_size))
    assert all(abs(a - b) < 0.01 for a, b in shares)  # every document has the same chance, whatever its length


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, odd_texts()).selectExpr("*", "1 AS copies", "2 AS target", "3 AS size")
    docs = docs.union(docs.selectExpr("doc_id", "text", "lang", "CAST(NULL AS string)", "n_chars", "copies", "target", "size"))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert set(map(str, mixed.collect())) <= set(map(str, docs.collect()))
    assert mix(docs.limit(0)).count() == 0
