"""The reports over stored documents, against plain versions of the same figures."""

import hashlib
import zlib

import pytest

from hearth.llm.decontamination import document_contamination
from hearth.llm.mixing import document_mix
from hearth.llm.quality import document_quality
from tests.llm.samples import documents, odd_texts, prose
from tests.llm.test_decontamination import plain

ITEMS = [(9, prose(50, 30)), (10, prose(50, 30)), (2, "Short one, here"), (3, None)]
# Made-up noise between the words marks bad texts.
TEXTS = (odd_texts() + [prose(60, 20) + " " + prose(50, 30), "a short one here", prose(61, 900) + " short one here"]
         + [prose(k, 80) if k % 2 else " ".join(["BUY!!! NOW!!!"] * 40) for k in range(100, 400)])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    first = len(TEXTS) - 300
    labels = [(first + k, k % 2, 0) for k in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_contamination(spark, root):
    for row, text in zip(sorted(document_contamination(spark, root).collect()), TEXTS, strict=True):
        n, hit, items = plain(text, ITEMS)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert tuple(row)[1:6] == (n, hit, len(items), digest, hit > 0 and 20 * hit >= n)


def test_mix(spark, root):
    rows = sorted(document_mix(spark, root).collect())
    assert [r["size"] for r in rows] == [len((t or "").split()) for t in TEXTS]
    for k in range(3):
        own = rows[k::3]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * max(r["size"] for r in own)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    assert rows == sorted(document_mix(spark, root).collect())


def test_quality(spark, root):
    rows = sorted(document_quality(spark, root).collect())
    assert [r.held_out for r in rows] == [zlib.crc32(str(k).encode()) % 3 == 1 for k in range(len(TEXTS))]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [(r.predicted, k % 2) for k, r in enumerate(rows[-300:]) if r.held_out]
    assert sum(a == b for a, b in unseen) > 0.95 * len(unseen)
