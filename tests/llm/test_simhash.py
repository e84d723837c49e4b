import random

import pytest
import xxhash

from hearth.llm.simhash import close_pairs, fingerprint, simhash_groups
from tests.llm.samples import documents, odd_texts, prose


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    least = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_close_pairs_are_all_pairs_within_the_distance(spark, distance):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(40)} | {0, 2 ** 64 - 1}
    for v in list(values):  # neighbours at every distance up to beyond the limit
        values |= {v ^ sum(1 << b for b in r.sample(range(64), d)) for d in range(1, 7)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance}
    assert {tuple(x) for x in found.collect()} == expected


def test_fingerprints_match_the_definition():
    for text in [*odd_texts(), prose(5, 300), "A b\x0bC d\x00e"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    base = prose(7, 400).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 390, 13)]
    texts = odd_texts() + near + [prose(k, 50) for k in range(20, 40)]
    prints = [plain_fingerprint(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    least = plain_components(range(len(texts)), linked)
    found = simhash_groups(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == [
        (k, f"{prints[k]:016x}", least[k]) for k in range(len(texts))]


def test_empty_table_and_missing_ids(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
    rows = simhash_groups(documents(spark, ["a b c d", "a b c d", "other words here"], [None, 5, None])).collect()
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == [(5, 5), (None, 5), (None, None)]
