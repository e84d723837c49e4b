import random
import re

import numpy as np

from hearth.llm import decontamination
from hearth.llm.decontamination import decontaminate, with_contamination
from hearth.llm.fm_index import FMIndex, suffix_order
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        theirs = words_of(item)
        n = min(window, len(theirs))
        for phrase in {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else ():
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) == phrase:
                    hit |= set(range(k, k + n))
                    if name is not None:
                        found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    r = random.Random(4)
    strings = [[r.randint(1, 3) for _ in range(r.randint(1, 60))] for _ in range(30)] + [[2] * 50, [1, 2] * 20, [1, 2] * 20]
    text = np.array([x for s in strings for x in [*s, 0]])
    assert sorted(suffix_order(text)) == list(range(len(text)))
    index = FMIndex(text, 3)
    phrases = [[r.randint(1, 3) for _ in range(r.randint(1, 9))] for _ in range(80)] + [[2] * 30]
    symbols, lengths = np.array(sum(phrases, [])), np.array([len(p) for p in phrases])
    low, high = index.search(symbols, np.cumsum(lengths) - lengths, lengths)
    for phrase, a, b in zip(phrases, low, high):
        expected = [k for k in range(len(text)) if text[k:k + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


def test_matches_brute_force(spark, monkeypatch):
    items = [(1, prose(50, 30)), (2, "Short one, here"), (3, prose(51, 13)), (4, None), (5, " ... "), (1, prose(52, 20)),
             (None, prose(53, 15)), (10, prose(50, 30))]
    texts = odd_texts() + [prose(60, 20) + " " + prose(50, 30) + " " + prose(61, 300), "a short. ONE here, yes",
                           prose(51, 13) + " " + prose(51, 13), prose(53, 15), " ".join([prose(52, 20)] * 3), "short one", "here"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = [plain(t, items) for t in texts]
    for size in (decontamination.BLOCK_BYTES, 150):  # one block of items, and several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = sorted(with_contamination(documents(spark, texts), bench).collect(), key=lambda r: r.row.doc_id)
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == expected
        for r in rows:
            covered = sum(len(words_of(r.row.text[s.start:s.end])) for s in r.spans)
            assert covered == r.n_hit == sum(s.end_word - s.first_word for s in r.spans)
    kept = {r.doc_id for r in decontaminate(documents(spark, texts), bench).collect()}
    assert kept == {k for k, (n, hit, _) in enumerate(expected) if not (hit and 20 * hit >= n)}


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some words"]).selectExpr("*", "1 AS items", "2 AS n_hit", "3 AS row")
    assert decontaminate(docs, none).collect() == docs.collect()
    assert decontaminate(docs.limit(0), none).count() == 0
