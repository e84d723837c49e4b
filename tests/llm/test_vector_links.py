import numpy as np

from hearth.llm import vector_links
from hearth.llm.vector_links import tile_pairs, vector_groups
from tests.llm.test_simhash import plain_components


def test_tiles_find_exactly_the_pairs_above_the_threshold():
    r = np.random.default_rng(1)
    base = r.normal(size=(60, 48))
    rows = np.concatenate([base + r.normal(size=base.shape) * s for s in (0, 0.05, 0.14, 0.142, 0.145, 0.2)]) * r.uniform(
        1e-3, 1e3, (360, 1))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    found = {(a, b) for p, q in tile_pairs(rows, None, 0.98) for a, b in zip(p.tolist(), q.tolist())}
    assert found == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b}
    across = {(a, b) for p, q in tile_pairs(rows[:100], rows[100:], 0.98) for a, b in zip(p.tolist(), q.tolist())}
    assert across == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near[:100, 100:])))}


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 20)  # several blocks a label
    r = np.random.default_rng(2)
    base = r.normal(size=(15, 16))
    vectors = [(base[k % 15] + r.normal(size=16) * 0.1).astype(np.float32).tolist() for k in range(150)]
    vectors[40:60] = [vectors[0]] * 20  # a group of copies
    labels = [k % 2 if k % 10 else 2 for k in range(150)]
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([float("inf")] + [1.0] * 15, 1),
           ([None] + [1.0] * 15, 1), (vectors[1], None), (vectors[1][:8], 1)]
    rows = [(k, v, label) for k, (v, label) in enumerate([*zip(vectors, labels), *odd])]
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = [(a, b) for a in range(150) for b in range(150) if a != b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    least = plain_components(range(len(rows)), linked)
    count = np.bincount([a for a, _ in linked], minlength=len(rows))
    found = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found)) == [(k, count[k], least[k], least[k] == k) for k in range(len(rows))]


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
