import random
from collections import Counter

from hearth.llm.line_runs import LineRuns, drop_common_lines, line_hash
from tests.llm.samples import documents, odd_texts

SPACE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(texts, least):
    """What is left of each text, by counting in one process."""
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def check(spark, texts, least, ids=None, **settings):
    found = drop_common_lines(documents(spark, texts, ids), least, **settings).collect()
    ids = ids or range(len(texts))
    assert sorted(map(tuple, found), key=str) == sorted(((k, *row) for k, row in zip(ids, plain(texts, least))), key=str)


def test_lines_of_many_documents_go(spark):
    r = random.Random(3)
    lines = ["Menu", " menu\t", "MENÜ", "menü", "", "  ", "About us", "about\xa0us", "\x0bMenu\r", "日本", "only here"]
    texts = ["\n".join(r.choices(lines, k=r.randint(0, 6)) + [str(r.randint(0, 60))]) for _ in range(120)]
    check(spark, texts + odd_texts() + ["Menu"] * 30 + ["\n" * 50, "Menu\n"], 10)


def test_repeated_and_missing_ids_and_other_columns(spark):
    texts = ["a\nb", "a\nc", "a\nc", "d", None, "", "d\nd"]
    check(spark, texts, 3, [1, 1, None, None, 2, 2, 3], batches=2)
    clashing = documents(spark, ["a\nb", "a"]).withColumnsRenamed({"lang": "lines", "source": "hashes", "n_chars": "batch"})
    assert {r.text for r in drop_common_lines(clashing, 2).collect()} == {"b", ""}


def test_one_document_is_enough_for_a_threshold_of_one(spark):
    check(spark, ["a\n\nb", "c", " "], 1)


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, []), 2).count() == 0


def test_runs_are_merged_and_go_on_from_stored_ones(spark):
    runs, seen = LineRuns(spark, 3), Counter()
    for batch in range(7):
        lines = [f"{batch}-{k}" for k in range(4)] + ["every batch"] + [f"twice {batch // 2}"] * 2
        seen.update(lines)
        runs.add(spark.createDataFrame([(x,) for x in lines], "text string").select(line_hash("text").alias("line")))
        assert all(len(level) < 3 for level in runs.levels)
        runs = LineRuns(spark, 3, runs.levels)
    runs.compact()
    assert sum(map(len, runs.levels)) == 1
    common = spark.createDataFrame([(x,) for x, n in seen.items() if n >= 3], "text string").select(line_hash("text"))
    assert sorted(runs.common().collect()) == sorted(common.collect())
